WITH hours AS (
    SELECT date_trunc('hour', loaded_at) AS hour_start, source_system, count(*) AS total_rows,
           count(*) - count(customer_id) AS null_customers,
           count(*) - count(order_amount) AS null_amounts,
           count(*) - count(status) AS null_statuses,
           count(*) FILTER (order_amount <= 0 OR order_date > loaded_at::DATE) AS invalid_rows
    FROM bronze_orders
    GROUP BY 1, 2
)
SELECT *, 50 * greatest(null_customers, null_amounts, null_statuses) > total_rows AS null_warning
FROM hours
