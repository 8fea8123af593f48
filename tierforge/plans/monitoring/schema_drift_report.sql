WITH records AS (
    SELECT source_system, load_date, record,
           min(load_date) OVER (PARTITION BY source_system) AS sender_since
    FROM ${json_order_lines}
    WHERE NOT malformed
)
SELECT source_system, entry.key AS field_name,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(entry.type)
            ELSE 'number' END AS json_type,
       count(*) AS record_count, min(load_date) AS first_seen, max(load_date) AS last_seen,
       entry.key IN ('order_id', 'customer_id', 'order_date', 'order_amount', 'status')
           AS is_declared,
       min(load_date) > min(sender_since) AS is_new
FROM records, LATERAL json_each(record) AS entry
GROUP BY 1, 2, 3
