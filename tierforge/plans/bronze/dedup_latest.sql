SELECT order_id, customer_id, order_date, order_amount, status, row_seq, updated_at, loaded_at
FROM bronze_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_seq DESC) = 1
