WITH batch AS (
    SELECT *, false AS from_source FROM bronze_orders WHERE loaded_at::DATE = DATE '2026-02-26'
    UNION ALL BY NAME
    SELECT *, true AS from_source FROM source_orders WHERE order_date = DATE '2026-02-26'
), offers AS (
    SELECT * FROM (
        SELECT DISTINCT ON (order_id) * FROM batch
        ORDER BY from_source DESC, loaded_at DESC, row_seq DESC
    )
    WHERE (order_id IS NULL OR order_amount <= 0 OR order_date > DATE '2026-02-26') IS NOT TRUE
), staying AS (
    SELECT * FROM silver_orders AS stored
    ANTI JOIN offers ON offers.order_id = stored.order_id
                    AND offers.order_amount IS DISTINCT FROM stored.order_amount
    WHERE is_current
), chosen_orders AS (
    SELECT * FROM offers ANTI JOIN staying USING (order_id)
), gates AS (
    SELECT (SELECT count(*) FROM batch)
               < 0.8 * sum(total_rows) FILTER (table_name = 'bronze.orders_raw')
           OR (SELECT count(*) FROM staying) + (SELECT count(*) FROM chosen_orders)
               < 0.75 * sum(total_rows) FILTER (table_name = 'silver.orders') AS failed
    FROM load_audit
    WHERE metric_date::DATE = DATE '2026-02-25'
)
SELECT * FROM ${facts_of_orders} WHERE (SELECT failed FROM gates) IS NOT TRUE
