SELECT order_id, customer_id, order_date, order_amount, status,
       date_trunc('month', order_date)::DATE AS month_year,
       (DATE '2026-02-26' - order_date)::INTEGER AS age_days
FROM source_orders
WHERE status IN ('shipped', 'delivered') AND order_amount > 0
