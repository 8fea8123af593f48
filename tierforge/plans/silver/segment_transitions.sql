WITH moves AS (
    SELECT customer_id, effective_date, lag(max(segment)) OVER by_day AS from_segment,
           max(segment) AS to_segment
    FROM silver_customers
    GROUP BY customer_id, effective_date
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY effective_date)
    QUALIFY row_number() OVER by_day > 1 AND from_segment IS DISTINCT FROM to_segment
)
SELECT year(effective_date)::INTEGER AS change_year, from_segment, to_segment,
       count(*) AS transition_count, count(DISTINCT customer_id) AS customer_count
FROM moves
GROUP BY ALL
