WITH cells AS (
    SELECT table_name,
           unnest(['order_id', 'customer_id', 'order_date', 'order_amount', 'status'])
               AS column_name,
           unnest([100, 100, 100, 99, 98]) AS needed,
           unnest([order_id IS NULL, customer_id IS NULL, order_date IS NULL, order_amount IS NULL,
                   status IS NULL]) AS is_null,
           is_row
    FROM (VALUES ('source_orders'), ('bronze_orders'), ('silver_orders')) AS names(table_name)
    LEFT JOIN (
        SELECT 'source_orders' AS table_name, true AS is_row, * FROM source_orders
        UNION ALL BY NAME SELECT 'bronze_orders' AS table_name, true AS is_row, * FROM bronze_orders
        UNION ALL BY NAME SELECT 'silver_orders' AS table_name, true AS is_row, * FROM silver_orders
    ) USING (table_name)
), counted AS (
    SELECT table_name, column_name, if(table_name = 'bronze_orders', 98, needed) AS needed,
           count(is_row) AS total_rows, count(is_row) FILTER (is_null) AS null_count
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, total_rows, null_count,
       (total_rows - null_count) / nullif(total_rows, 0) AS completeness,
       needed / 100 AS threshold,
       total_rows > 0 AND 100 * (total_rows - null_count) >= needed * total_rows AS passed
FROM counted
