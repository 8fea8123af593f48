WITH records AS (
    SELECT cust_id, cust_name, email, address, country, segment, pricing_id
    FROM ${change_feed}
    WHERE change_action IN ('INSERT', 'UPDATE')
)
SELECT *, to_json(records)::TEXT AS raw_json, TIMESTAMP '2026-02-27 02:00:00' AS loaded_at,
       DATE '2026-02-27' AS load_date
FROM records
