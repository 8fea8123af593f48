SELECT row_seq, order_id, customer_id, order_date, order_amount, status, loaded_at
FROM bronze_orders
WHERE loaded_at >= TIMESTAMP '2026-02-26 20:00:00'
  AND ((SELECT max(loaded_at) FROM bronze_orders) > (SELECT max(updated_at) FROM silver_orders))
      IS NOT FALSE
