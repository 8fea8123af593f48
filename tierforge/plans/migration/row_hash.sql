WITH written AS (
    SELECT *, [order_id::TEXT, customer_id::TEXT, order_date::TEXT, order_amount::TEXT, status]
        AS texts
    FROM legacy_orders
)
SELECT * EXCLUDE (texts),
       md5(coalesce(array_to_string(texts, '|'), '')) AS plain_hash,
       md5(array_to_string([coalesce(length(item) || ':' || item, 'N') FOR item IN texts], '|'))
           AS safe_hash
FROM written
