WITH chosen_orders AS (
    SELECT DISTINCT ON (order_id) *, min(effective_date) OVER (PARTITION BY order_id) AS first_date
    FROM silver_orders
    WHERE is_current OR effective_date < DATE '2026-02-11'
    ORDER BY effective_date DESC, order_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
             order_date DESC NULLS LAST, status DESC NULLS LAST
)
SELECT facts.*,
       CASE WHEN effective_date < DATE '2026-02-11' THEN 'kept'
            WHEN first_date < DATE '2026-02-11' THEN 'updated'
            ELSE 'inserted' END AS load_action
FROM ${facts_of_orders} AS facts
JOIN chosen_orders USING (order_id)
