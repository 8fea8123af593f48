WITH chosen_orders AS (
    SELECT DISTINCT ON (order_id) *
    FROM silver_orders
    WHERE is_current
    ORDER BY effective_date DESC, order_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
             order_date DESC NULLS LAST, status DESC NULLS LAST
)
SELECT * FROM ${facts_of_orders}
