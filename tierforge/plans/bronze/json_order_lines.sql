WITH lines AS (
    SELECT *,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END
               AS record
    FROM landing_lines
    WHERE source_file LIKE '%.json' AND raw_line <> ''
)
SELECT source_file, source_system, arrived_at::DATE AS load_date,
       TRY_CAST(regexp_extract(record ->> 'order_id', '^[+-]?\d+$') AS BIGINT) AS order_id,
       TRY_CAST(regexp_extract(record ->> 'customer_id', '^[+-]?\d+$') AS BIGINT) AS customer_id,
       TRY_CAST(regexp_extract(record ->> 'order_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
       TRY_CAST(regexp_extract(record ->> 'order_amount', '^[-+.\deE]+$') AS DECIMAL(10, 2))
           AS order_amount,
       CASE WHEN json_type(record, '$.status') = 'VARCHAR' THEN record ->> 'status' END AS status,
       raw_line AS raw_json,
       record IS NULL AS malformed,
       record, arrived_at, line_no
FROM lines
