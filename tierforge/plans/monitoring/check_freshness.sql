WITH updates AS (
    SELECT 'source_orders' AS table_name, max(updated_at) AS last_update FROM source_orders
    UNION ALL SELECT 'bronze_orders', max(loaded_at) FROM bronze_orders
    UNION ALL SELECT 'silver_orders', max(updated_at) FROM silver_orders
    UNION ALL SELECT 'silver_customers', max(updated_at) FROM silver_customers
    UNION ALL SELECT 'order_cdc_log', max(received_at) FROM order_cdc_log
)
SELECT *, (epoch_us(TIMESTAMP '2026-02-27') - epoch_us(last_update)) / 1e6 / 60 AS minutes_since,
       (minutes_since <= 60) IS TRUE AS passed
FROM updates
