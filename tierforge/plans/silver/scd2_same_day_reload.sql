WITH offers AS (
    SELECT * EXCLUDE (is_valid) FROM ${daily_order_rows} WHERE load_date = DATE '2026-02-13'
), met AS (
    SELECT stored.*,
           is_current AND offers.order_id IS NOT NULL
               AND stored.order_amount IS DISTINCT FROM offers.order_amount AS closes
    FROM silver_orders AS stored
    LEFT JOIN offers USING (order_id)
    WHERE effective_date < DATE '2026-02-13'
)
SELECT order_id, customer_id, order_date, order_amount, status, effective_date,
       if(closes, DATE '2026-02-12', end_date) AS end_date,
       if(closes, false, is_current) AS is_current
FROM met
UNION ALL
SELECT *, NULL, true
FROM offers
WHERE order_id NOT IN (SELECT order_id FROM met WHERE is_current AND NOT closes)
