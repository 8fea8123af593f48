SELECT order_id, customer_id, order_date, order_amount, status, loaded_at::DATE AS load_date,
       (order_amount <= 0 OR order_date > loaded_at::DATE) IS NOT TRUE AS is_valid
FROM bronze_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, loaded_at::DATE ORDER BY loaded_at DESC, row_seq DESC
) = 1
