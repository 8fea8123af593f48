SELECT order_id, customer_id, effective_date, order_amount,
       CASE WHEN customer_id IS NULL THEN 'null_key'
            WHEN customer_id IN (SELECT customer_id FROM silver_customers) THEN 'not_current'
            ELSE 'unknown' END AS reason
FROM silver_orders
ANTI JOIN (SELECT customer_id FROM silver_customers WHERE is_current) USING (customer_id)
WHERE is_current
