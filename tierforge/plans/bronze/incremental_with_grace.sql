WITH newest AS (SELECT coalesce(max(updated_at), TIMESTAMP '2020-01-01') AS mark FROM bronze_orders)
SELECT order_id, customer_id, order_date, order_amount, status, updated_at,
       updated_at <= (SELECT mark FROM newest) AS is_late
FROM source_orders
ANTI JOIN bronze_orders USING (order_id, updated_at)
WHERE updated_at > (SELECT mark FROM newest) - INTERVAL 48 HOUR
