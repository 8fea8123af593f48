WITH combinations AS (
    SELECT 'source_key' AS check_name, count(*) AS copies FROM source_orders GROUP BY order_id
    UNION ALL
    SELECT 'order_version_key', count(*) FROM silver_orders GROUP BY order_id, effective_date
    UNION ALL
    SELECT 'customer_version_key', count(*) FROM silver_customers
    GROUP BY customer_id, effective_date
    UNION ALL
    SELECT 'legacy_key', count(*) FROM legacy_orders GROUP BY order_id
    UNION ALL
    SELECT 'legacy_row', count(*) FROM legacy_orders
    GROUP BY order_id, customer_id, order_date, order_amount, status
    UNION ALL
    SELECT unnest(['source_key', 'order_version_key', 'customer_version_key', 'legacy_key',
                   'legacy_row']), 0
)
SELECT check_name, sum(copies)::BIGINT AS total_rows,
       count(*) FILTER (copies > 0) AS distinct_count,
       sum(greatest(copies - 1, 0))::BIGINT AS duplicate_rows,
       count(*) FILTER (copies > 1) AS repeated_keys,
       max(copies) <= 1 AS passed
FROM combinations
GROUP BY check_name
