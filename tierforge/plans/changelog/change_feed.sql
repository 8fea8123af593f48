WITH extracts AS ${daily_customer_rows},
earlier AS (SELECT * EXCLUDE (load_date) FROM extracts WHERE load_date = DATE '2026-02-13'),
later AS (SELECT * EXCLUDE (load_date) FROM extracts WHERE load_date = DATE '2026-02-26'),
changes AS (
    SELECT *, if(cust_id IN (SELECT cust_id FROM earlier), 'UPDATE', 'INSERT') AS change_action
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'DELETE' FROM earlier ANTI JOIN later USING (cust_id)
)
SELECT cust_id, change_action, change_action = 'UPDATE' AS is_update,
       sha256(length(cust_id::TEXT) || ':' || cust_id) AS row_id,
       TIMESTAMP '2026-02-27 02:00:00' AS changed_at,
       cust_name, email, address, country, segment, pricing_id
FROM changes
