WITH compared AS (
    SELECT order_id,
           CASE WHEN migrated.order_id IS NULL THEN 'only_legacy'
                WHEN legacy.order_id IS NULL THEN 'only_new' END AS one_sided,
           nullif(concat_ws(
               ',',
               if(legacy.customer_id IS DISTINCT FROM migrated.customer_id, 'customer_id', NULL),
               if(legacy.order_date IS DISTINCT FROM migrated.order_date, 'order_date', NULL),
               if(legacy.order_amount IS DISTINCT FROM migrated.order_amount, 'order_amount', NULL),
               if(legacy.status IS DISTINCT FROM migrated.status, 'status', NULL)
           ), '') AS unequal
    FROM legacy_orders AS legacy
    FULL JOIN source_orders AS migrated USING (order_id)
)
SELECT order_id,
       coalesce(one_sided, if(unequal IS NULL, 'equal', 'different')) AS finding,
       CASE WHEN one_sided IS NULL THEN unequal END AS differing_columns
FROM compared
WHERE ('0x' || md5(order_id::TEXT)[:8])::BIGINT % 10 = 0
