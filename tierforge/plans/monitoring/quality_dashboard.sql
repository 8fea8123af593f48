SELECT table_name, metric_date::DATE AS metric_day, avg(total_rows) AS avg_rows,
       avg(null_pct) AS avg_null_pct,
       100 * count(*) FILTER (validation_passed) / count(*) AS pass_rate,
       avg(load_duration_minutes) AS avg_load_minutes
FROM load_audit
WHERE metric_date >= TIMESTAMP '2026-01-27'
GROUP BY 1, 2
