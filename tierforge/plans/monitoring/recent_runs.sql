SELECT run_id, table_name,
       row_number() OVER (
           PARTITION BY table_name ORDER BY coalesce(scheduled_at, metric_date) DESC, run_id DESC
       )::INTEGER AS recency_rank,
       scheduled_at, metric_date, total_rows, validation_passed
FROM load_audit
QUALIFY recency_rank <= 10
