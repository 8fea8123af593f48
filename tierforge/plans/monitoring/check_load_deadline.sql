WITH runs AS (
    SELECT table_name, cadence,
           epoch_us(metric_date) - epoch_us(CASE cadence
               WHEN 'daily' THEN date_trunc('day', scheduled_at) + INTERVAL 4 HOUR
               WHEN 'hourly' THEN date_trunc('hour', scheduled_at) + INTERVAL 30 MINUTE
               WHEN 'monthly' THEN date_trunc('month', scheduled_at) + INTERVAL 3 DAY
           END) AS late_by
    FROM load_audit
)
SELECT table_name, cadence, count(*) AS run_count, count(*) FILTER (late_by > 0) AS late_runs,
       greatest(max(late_by), 0) // 1000000 AS worst_delay_seconds, max(late_by) <= 0 AS passed
FROM runs
WHERE late_by IS NOT NULL
GROUP BY table_name, cadence
