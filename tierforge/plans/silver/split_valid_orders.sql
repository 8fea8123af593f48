WITH judged AS (
    SELECT *, nullif(concat_ws(
        ',',
        if(order_id IS NULL, 'missing_key', NULL),
        if(order_amount <= 0, 'bad_amount', NULL),
        if(order_date > loaded_at::DATE, 'future_date', NULL),
        if(status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'),
           'bad_status', NULL)
    ), '') AS reasons
    FROM bronze_orders
)
SELECT row_seq, order_id, customer_id, order_date, order_amount, status,
       reasons IS NULL AS is_valid, reasons
FROM judged
