WITH ranked AS (
    SELECT received_at::DATE AS received_date, epoch_us(received_at) // 1000 - ts_ms AS latency,
           row_number() OVER (PARTITION BY received_date ORDER BY latency) AS place,
           count(*) OVER (PARTITION BY received_date) AS messages
    FROM ${order_messages}
    WHERE ts_ms IS NOT NULL
), days AS (
    SELECT received_date, count(*) AS message_count, max(latency) AS max_latency_ms,
           min(latency) FILTER (100 * place >= 99 * messages) AS p99_latency_ms
    FROM ranked
    GROUP BY received_date
)
SELECT *, p99_latency_ms < 60000 AS passed FROM days
