WITH daily AS (
    SELECT order_id, op, amount, epoch_ms(ts_ms)::DATE AS effective_date
    FROM ${order_messages}
    WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY order_id, effective_date ORDER BY ts_ms DESC, log_seq DESC
    ) = 1
), boundaries AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY order_id ORDER BY effective_date)
    QUALIFY op = 'd'
         OR lag(op, 1, 'd') OVER by_day = 'd'
         OR amount IS DISTINCT FROM lag(amount) OVER by_day
)
SELECT order_id, amount AS order_amount, effective_date,
       lead(effective_date) OVER by_day - 1 AS end_date,
       lead(effective_date) OVER by_day IS NULL AS is_current
FROM boundaries
WINDOW by_day AS (PARTITION BY order_id ORDER BY effective_date)
QUALIFY op <> 'd'
