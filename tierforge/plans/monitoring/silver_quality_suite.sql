WITH checked AS (
    SELECT *, status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled') AS is_allowed
    FROM silver_orders
    WHERE is_current
), found AS (
    SELECT 'not_null' AS check_name, count(*) AS violations
    FROM checked WHERE customer_id IS NULL OR order_date IS NULL
    UNION ALL
    SELECT 'single_current', count(*)
    FROM (SELECT order_id FROM checked GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'open_ended', count(end_date) FROM checked
    UNION ALL SELECT 'amounts', count(*) FROM checked WHERE order_amount < 0
    UNION ALL SELECT 'status_valid', count(*) FROM checked WHERE NOT is_allowed
    UNION ALL SELECT 'status_present', 5 - count(DISTINCT status) FROM checked WHERE is_allowed
    UNION ALL
    SELECT 'customer_exists', count(*)
    FROM (SELECT DISTINCT customer_id FROM checked)
    ANTI JOIN (SELECT customer_id FROM silver_customers WHERE is_current) USING (customer_id)
    UNION ALL
    SELECT 'recent_orders', (count(*) = 0)::BIGINT FROM checked WHERE order_date >= '2026-02-12'
    UNION ALL
    SELECT 'volume', ((5 * (SELECT count(*) FROM checked) < 4 * sum(total_rows)) IS TRUE)::BIGINT
    FROM load_audit
    WHERE table_name = 'silver.orders' AND metric_date::DATE = DATE '2026-02-12'
)
SELECT *, violations = 0 AS passed FROM found
