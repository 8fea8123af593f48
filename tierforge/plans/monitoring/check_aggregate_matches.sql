WITH totals AS (
    SELECT date_trunc('month', order_date)::DATE AS month_year, customer_id,
           count(*) FILTER (is_gold) AS gold_count,
           count(*) FILTER (NOT is_gold) AS source_count,
           coalesce(sum(order_amount) FILTER (is_gold), 0)::DECIMAL(20, 2) AS gold_amount,
           coalesce(sum(order_amount) FILTER (NOT is_gold), 0)::DECIMAL(20, 2) AS source_amount
    FROM (
        SELECT *, true AS is_gold FROM silver_orders WHERE is_current
        UNION ALL BY NAME
        SELECT *, false AS is_gold FROM source_orders
    )
    GROUP BY 1, 2
)
SELECT *, (gold_amount - source_amount)::DECIMAL(20, 2) AS amount_gap,
       gold_count = source_count AND gold_amount = source_amount AS passed
FROM totals
