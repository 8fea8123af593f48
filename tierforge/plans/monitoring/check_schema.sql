WITH cells AS (
    SELECT source_system, record,
           unnest(['order_id', 'customer_id', 'order_date', 'order_amount', 'status'])
               AS column_name,
           unnest([order_id IS NULL, customer_id IS NULL, order_date IS NULL, order_amount IS NULL,
                   status IS NULL]) AS unread
    FROM ${json_order_lines}
    WHERE NOT malformed
), counted AS (
    SELECT source_system, column_name, count(*) AS record_count,
           count(*) FILTER (json_type(record, '$.' || column_name) IS NULL) AS missing_count,
           count(*) FILTER (unread AND json_type(record, '$.' || column_name) <> 'NULL')
               AS unfit_count
    FROM cells
    GROUP BY source_system, column_name
)
SELECT *, missing_count = 0 AND unfit_count = 0 AS passed FROM counted
