WITH changed AS (
    SELECT * FROM source_orders WHERE updated_at >= TIMESTAMP '2026-02-13'
), chosen_orders AS (
    SELECT customer_id, order_date, order_amount FROM changed
    UNION ALL
    SELECT customer_id, order_date, order_amount
    FROM silver_orders ANTI JOIN changed USING (order_id)
    WHERE is_current
)
SELECT * FROM ${sales_of_orders}
