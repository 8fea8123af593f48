WITH tested AS (
    SELECT 'amount_positive' AS rule_name, order_amount > 0 AS holds FROM source_orders
    UNION ALL SELECT 'date_not_future', order_date <= DATE '2026-02-26' FROM source_orders
    UNION ALL SELECT 'date_realistic', order_date >= DATE '2000-01-01' FROM source_orders
    UNION ALL SELECT 'discount_in_range', discount_pct BETWEEN 0 AND 1 FROM dim_discounts
    UNION ALL
    SELECT unnest(['amount_positive', 'date_not_future', 'date_realistic', 'discount_in_range']),
           NULL
)
SELECT rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS violations,
       count(*) FILTER (holds) / nullif(count(holds), 0) AS accuracy,
       bool_and(holds) IS NOT FALSE AS passed
FROM tested
GROUP BY rule_name
