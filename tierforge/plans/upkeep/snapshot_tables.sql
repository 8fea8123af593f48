SELECT table_name, loaded_at::DATE AS load_date, count(*) AS copied_rows,
       count(DISTINCT row_seq) AS distinct_rows, max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'bronze_orders' AS table_name, row_seq, loaded_at FROM bronze_orders
    UNION ALL SELECT 'bronze_customers', row_seq, loaded_at FROM bronze_customers
    UNION ALL SELECT 'product_prices', row_seq, loaded_at FROM product_prices
)
WHERE loaded_at <= TIMESTAMP '2026-02-26 10:00:00'
GROUP BY 1, 2
