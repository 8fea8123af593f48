WITH lines AS (
    SELECT *, NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS malformed
    FROM landing_lines
    WHERE source_file LIKE '%.csv'
      AND raw_line NOT IN ('', 'order_id,customer_id,order_date,order_amount,status')
)
SELECT *,
       CASE WHEN NOT malformed THEN [
           nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM lines
