SELECT source_file, source_system, arrived_at, line_no,
       TRY_CAST(regexp_extract(fields[1], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS order_id,
       TRY_CAST(regexp_extract(fields[2], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS customer_id,
       TRY_CAST(regexp_extract(fields[3], '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS order_date,
       TRY_CAST(regexp_extract(fields[4], '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(10, 2))
           AS order_amount,
       fields[5] AS status,
       malformed
FROM ${csv_line_fields}
