WITH fields AS (
    SELECT log_seq, order_id, op, ts_ms,
           unnest(['customer_id', 'order_date', 'amount', 'status']) AS field_name,
           unnest([old_image.customer_id::TEXT, old_image.order_date::TEXT,
                   old_image.amount::TEXT, old_image.status]) AS was,
           unnest([new_image.customer_id::TEXT, new_image.order_date::TEXT,
                   new_image.amount::TEXT, new_image.status]) AS became
    FROM ${order_messages}
    WHERE usable
)
SELECT log_seq, field_name, order_id, op, ts_ms,
       CASE WHEN op <> 'c' THEN was END AS old_value,
       CASE WHEN op <> 'd' THEN became END AS new_value
FROM fields
WHERE old_value IS DISTINCT FROM new_value
