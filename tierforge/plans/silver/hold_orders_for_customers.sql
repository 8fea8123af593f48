WITH seen AS (
    SELECT DISTINCT row_seq, order_id, customer_id, order_date, order_amount, status, loaded_at
    FROM bronze_orders
    WHERE loaded_at < '2026-02-27'
), dated AS (
    SELECT *,
           CASE WHEN customer_id IN (SELECT customer_id FROM silver_customers WHERE is_current)
                THEN loaded_at
                ELSE (SELECT min(loaded_at) FROM bronze_customers
                      WHERE cust_id = seen.customer_id AND loaded_at < '2026-02-27')
           END AS known_at
    FROM seen
)
SELECT * EXCLUDE (known_at),
       CASE WHEN customer_id IS NULL THEN 'rejected'
            WHEN known_at <= loaded_at THEN 'passed'
            WHEN known_at <= loaded_at + INTERVAL 48 HOUR THEN 'released'
            WHEN loaded_at + INTERVAL 48 HOUR < '2026-02-27' THEN 'expired'
            ELSE 'waiting'
       END AS outcome,
       CASE outcome WHEN 'passed' THEN loaded_at WHEN 'released' THEN known_at END AS admitted_at
FROM dated
