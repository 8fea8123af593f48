SELECT order_id, customer_id, order_date, order_amount, status, effective_date,
       CASE WHEN NOT reopened THEN end_date END AS end_date,
       reopened OR is_current AS is_current
FROM (
    SELECT *, (NOT is_current AND end_date >= '2026-02-05') IS TRUE AS reopened FROM silver_orders
)
WHERE effective_date <= '2026-02-05'
