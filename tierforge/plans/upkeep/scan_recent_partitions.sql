SELECT row_seq, order_id, customer_id, order_date, order_amount, status,
       loaded_at::DATE AS load_date
FROM bronze_orders
WHERE loaded_at >= TIMESTAMP '2026-02-25' AND order_amount > 1000
