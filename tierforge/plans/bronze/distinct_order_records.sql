SELECT order_id, customer_id, order_date, order_amount, status, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM bronze_orders
GROUP BY ALL
