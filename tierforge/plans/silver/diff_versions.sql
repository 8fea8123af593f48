WITH past AS (
    SELECT order_id, customer_id, order_date, order_amount, status FROM silver_orders
    WHERE DATE '2026-02-05' BETWEEN effective_date AND coalesce(end_date, DATE 'infinity')
), present AS (
    SELECT order_id, customer_id, order_date, order_amount, status FROM silver_orders
    WHERE DATE '2026-02-12' BETWEEN effective_date AND coalesce(end_date, DATE 'infinity')
)
SELECT *, 'removed' AS side, count(*) AS copies FROM (FROM past EXCEPT ALL FROM present)
GROUP BY ALL
UNION ALL
SELECT *, 'added', count(*) FROM (FROM present EXCEPT ALL FROM past)
GROUP BY ALL
