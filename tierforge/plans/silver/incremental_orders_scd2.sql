WITH offers AS (
    SELECT order_id, customer_id, order_date, order_amount, status
    FROM source_orders
    WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '2020-01-01') FROM silver_orders)
      AND (order_amount <= 0 OR order_date > DATE '2026-02-27') IS NOT TRUE
), met AS (
    SELECT stored.*,
           is_current AND offers.order_id IS NOT NULL
               AND stored.order_amount IS DISTINCT FROM offers.order_amount AS closes
    FROM silver_orders AS stored
    LEFT JOIN offers USING (order_id)
)
SELECT order_id, customer_id, order_date, order_amount, status, effective_date,
       if(closes, DATE '2026-02-26', end_date) AS end_date,
       if(closes, false, is_current) AS is_current,
       created_at,
       if(closes, TIMESTAMP '2026-02-27 02:00:00', updated_at) AS updated_at
FROM met
UNION ALL
SELECT *, DATE '2026-02-27', NULL, true,
       TIMESTAMP '2026-02-27 02:00:00', TIMESTAMP '2026-02-27 02:00:00'
FROM offers
WHERE order_id NOT IN (SELECT order_id FROM met WHERE is_current AND NOT closes)
