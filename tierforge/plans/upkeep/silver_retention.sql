SELECT order_id, customer_id, order_date, order_amount, status, effective_date, end_date, is_current
FROM silver_orders
WHERE is_current IS NOT FALSE OR end_date IS NULL OR end_date >= DATE '2021-02-26'
