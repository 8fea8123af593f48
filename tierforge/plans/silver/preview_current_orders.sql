SELECT order_id, customer_id, order_date, order_amount, status, effective_date
FROM silver_orders
WHERE is_current
ORDER BY effective_date DESC, order_id, customer_id NULLS FIRST, order_date NULLS FIRST,
         order_amount NULLS FIRST, status NULLS FIRST
LIMIT 1000
