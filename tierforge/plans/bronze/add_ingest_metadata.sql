SELECT source_file,
       row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS row_no,
       source_system,
       dense_rank() OVER (ORDER BY arrived_at::DATE) AS batch_id,
       TIMESTAMP '2026-02-27 02:00:00' AS loaded_at,
       DATE '2026-02-27' AS load_date,
       raw_line
FROM landing_lines
WHERE raw_line <> '' AND NOT (line_no = 1 AND source_file LIKE '%.csv')
