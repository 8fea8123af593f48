SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, address, effective_date,
       end_date, lag(address) OVER in_order AS previous_address,
       (coalesce(end_date, DATE '2026-02-26') - effective_date + 1)::INTEGER AS days_valid
FROM (SELECT DISTINCT customer_id, address, effective_date, end_date FROM silver_customers)
WINDOW in_order AS (
    PARTITION BY customer_id ORDER BY effective_date, end_date NULLS LAST, address NULLS LAST
)
