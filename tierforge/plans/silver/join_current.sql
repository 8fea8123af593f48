SELECT order_id, customer_id, order_date, order_amount, customer_name, country, segment
FROM silver_orders
JOIN silver_customers USING (customer_id)
WHERE silver_orders.is_current AND silver_customers.is_current
