SELECT order_id, customer_id, order_date, order_amount, status,
       count(*) FILTER (is_legacy) AS legacy_copies,
       count(*) FILTER (NOT is_legacy) AS new_copies,
       CASE WHEN bool_and(is_legacy) THEN 'missing_in_new'
            WHEN NOT bool_or(is_legacy) THEN 'extra_in_new'
            ELSE 'copies_differ' END AS finding
FROM (
    SELECT *, true AS is_legacy FROM legacy_orders
    UNION ALL BY NAME
    SELECT *, false AS is_legacy FROM source_orders
)
GROUP BY order_id, customer_id, order_date, order_amount, status
HAVING legacy_copies <> new_copies
