SELECT CASE WHEN loaded_at < '2026-02-20' THEN 'as_of' ELSE 'added' END AS side,
       dense_rank() OVER (ORDER BY loaded_at) AS batch_id,
       row_seq, order_id, customer_id, order_date, order_amount, status, loaded_at
FROM bronze_orders
