WITH delivered AS (
    SELECT * FROM ${daily_customer_rows} WHERE load_date = DATE '2026-02-26'
), met AS (
    SELECT stored.*,
           is_current AND cust_id IS NOT NULL
               AND stored.address IS DISTINCT FROM delivered.address AS closes
    FROM silver_customers AS stored
    LEFT JOIN delivered ON cust_id = customer_id
)
SELECT customer_id, customer_name, email, address, country, segment, pricing_id, effective_date,
       if(closes, DATE '2026-02-25', end_date) AS end_date,
       if(closes, false, is_current) AS is_current
FROM met
UNION ALL
SELECT *, NULL, true
FROM delivered
WHERE cust_id NOT IN (SELECT customer_id FROM met WHERE is_current AND NOT closes)
