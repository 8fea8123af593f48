WITH missing AS (
    SELECT 'customer_id' AS column_name, customer_id AS id, count(*) AS copies
    FROM source_orders
    ANTI JOIN (SELECT * FROM silver_customers WHERE is_current) USING (customer_id)
    GROUP BY customer_id
    UNION ALL
    SELECT 'product_id', product_id, count(*)
    FROM source_orders
    ANTI JOIN product_prices USING (product_id)
    GROUP BY product_id
)
SELECT column_name, (SELECT count(*) FROM source_orders) AS checked_rows,
       coalesce(sum(copies), 0)::BIGINT AS missing_rows, count(copies) AS missing_keys,
       coalesce(array_to_string(min(id, 10), ','), '') AS example_keys,
       count(copies) = 0 AS passed
FROM (VALUES ('customer_id'), ('product_id')) AS names(column_name)
LEFT JOIN missing USING (column_name)
GROUP BY column_name
