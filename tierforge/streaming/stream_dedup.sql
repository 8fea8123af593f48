SELECT DISTINCT order_id, op, ts_ms, amount, status
FROM ${order_messages}
WHERE usable AND epoch_us(received_at - INTERVAL 48 HOUR) <= ts_ms::HUGEINT * 1000
