WITH batch AS (
    SELECT order_id, order_amount FROM ${daily_order_rows} WHERE load_date = DATE '2026-02-26'
), stored AS (
    SELECT order_id, order_amount FROM silver_orders WHERE is_current
), staying AS (
    SELECT * FROM stored
    ANTI JOIN batch ON batch.order_id = stored.order_id
                   AND batch.order_amount IS DISTINCT FROM stored.order_amount
), contents AS (
    SELECT 0 AS turn, 'start' AS attempt, count(*) AS candidate_rows,
           coalesce(sum(order_amount), 0)::DECIMAL(20, 2) AS amount
    FROM stored
    UNION ALL
    SELECT 1, 'merge', count(*), coalesce(sum(order_amount), 0)::DECIMAL(20, 2)
    FROM (FROM staying UNION ALL FROM batch ANTI JOIN staying USING (order_id))
    UNION ALL
    SELECT 2, 'reload', count(*), coalesce(sum(order_amount), 0)::DECIMAL(20, 2) FROM batch
), judged AS (
    SELECT *, (5 * candidate_rows < 4 * baseline_rows AND turn > 0) IS NOT TRUE AS published
    FROM (
        SELECT *, (SELECT sum(total_rows)::BIGINT FROM load_audit
                   WHERE table_name = 'silver.orders' AND metric_date::DATE = DATE '2026-02-25')
                      AS baseline_rows
        FROM contents
    )
)
SELECT attempt, candidate_rows, baseline_rows, published,
       arg_max(candidate_rows, turn) FILTER (published) OVER (ORDER BY turn) AS visible_rows,
       arg_max(amount, turn) FILTER (published) OVER (ORDER BY turn) AS visible_amount
FROM judged
QUALIFY turn > 0
