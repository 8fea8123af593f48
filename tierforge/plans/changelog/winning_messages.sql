SELECT order_id, customer_id, order_date, amount AS order_amount, status, ts_ms, op
FROM ${order_messages}
WHERE usable
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, log_seq DESC) = 1
