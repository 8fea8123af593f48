WITH winners AS ${winning_messages}
SELECT order_id, customer_id, order_date, order_amount, status, NULL::BIGINT AS ts_ms
FROM silver_orders
ANTI JOIN winners USING (order_id)
WHERE is_current
UNION ALL
SELECT * EXCLUDE (op) FROM winners WHERE op <> 'd'
