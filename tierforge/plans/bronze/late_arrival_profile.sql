WITH changes AS (
    SELECT order_id, updated_at, min(loaded_at) AS arrived_at
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, max(updated_at) OVER (
        ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS mark
    FROM changes
)
SELECT arrived_at::DATE AS load_date,
       count(*) AS change_count,
       count(*) FILTER (updated_at <= mark) AS late_count,
       count(*) FILTER (updated_at <= mark - INTERVAL 24 HOUR) AS missed_24h,
       count(*) FILTER (updated_at <= mark - INTERVAL 48 HOUR) AS missed_48h
FROM marked
GROUP BY ALL
