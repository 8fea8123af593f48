WITH days AS (
    SELECT load_date,
           (SELECT count(*) FROM bronze_orders WHERE loaded_at::DATE = load_date) AS row_count,
           (SELECT sum(total_rows)::BIGINT FROM load_audit
            WHERE table_name = 'bronze.orders_raw' AND metric_date::DATE = load_date - 1)
               AS baseline_rows
    FROM (SELECT DATE '2026-02-13' + range::INTEGER AS load_date FROM range(14))
)
SELECT *, CASE WHEN baseline_rows > 0 THEN row_count / baseline_rows END AS ratio,
       CASE WHEN ratio IS NULL THEN 'skipped'
            WHEN 5 * row_count >= 4 * baseline_rows THEN 'passed'
            ELSE 'failed' END AS outcome
FROM days
