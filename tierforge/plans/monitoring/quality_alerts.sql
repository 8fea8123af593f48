WITH timed AS (
    SELECT *, CASE WHEN isfinite(load_duration_minutes) THEN round(load_duration_minutes * 60) END
        AS duration
    FROM load_audit
), compared AS (
    SELECT *, lag(total_rows) OVER earlier AS previous_rows,
           sum(duration) OVER earlier AS earlier_total, count(duration) OVER earlier AS earlier_runs
    FROM timed
    WINDOW earlier AS (
        PARTITION BY table_name ORDER BY metric_date, run_id
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
), alerts AS (
    SELECT *, 'row_drop' AS alert_name, 'critical' AS severity FROM compared
    WHERE previous_rows > 0 AND 5 * total_rows < 4 * previous_rows
    UNION ALL
    SELECT *, 'late_load', 'critical' FROM compared
    WHERE metric_date > scheduled_at + CASE cadence
        WHEN 'hourly' THEN INTERVAL 30 MINUTE
        WHEN 'daily' THEN INTERVAL 1 HOUR
        WHEN 'monthly' THEN INTERVAL 3 DAY END
    UNION ALL
    SELECT *, 'null_share', 'warning' FROM compared WHERE isfinite(null_pct) AND null_pct > 0.02
    UNION ALL
    SELECT *, 'slow_load', 'warning' FROM compared
    WHERE earlier_total > 0 AND duration * earlier_runs >= 2 * earlier_total
)
SELECT run_id, alert_name, table_name, metric_date, severity FROM alerts
