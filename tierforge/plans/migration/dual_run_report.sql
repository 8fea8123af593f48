WITH migrated AS (
    SELECT order_id, customer_id, order_date, order_amount, status FROM source_orders
), tagged AS (
    SELECT 'legacy' AS tag, * FROM legacy_orders
    UNION ALL SELECT 'new', * FROM migrated
    UNION ALL SELECT 'only_legacy', * FROM (FROM legacy_orders EXCEPT ALL FROM migrated)
    UNION ALL SELECT 'only_new', * FROM (FROM migrated EXCEPT ALL FROM legacy_orders)
)
SELECT order_date,
       count(*) FILTER (tag = 'legacy') AS legacy_rows,
       count(*) FILTER (tag = 'new') AS new_rows,
       coalesce(sum(order_amount) FILTER (tag = 'legacy'), 0)::DECIMAL(20, 2) AS legacy_amount,
       coalesce(sum(order_amount) FILTER (tag = 'new'), 0)::DECIMAL(20, 2) AS new_amount,
       count(*) FILTER (tag = 'only_legacy') AS only_legacy,
       count(*) FILTER (tag = 'only_new') AS only_new,
       bool_and(tag IN ('legacy', 'new')) AS is_match
FROM tagged
GROUP BY order_date
