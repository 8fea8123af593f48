WITH seeded AS (
    SELECT DISTINCT ON (order_id)
           order_id, customer_id, order_date, order_amount, status, updated_at
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND loaded_at < TIMESTAMP '2026-02-20'
    ORDER BY loaded_at DESC, row_seq DESC
), changed AS (
    SELECT order_id, customer_id, order_date, order_amount, status, updated_at
    FROM source_orders
    WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '2020-01-01') FROM seeded)
)
SELECT * FROM changed
UNION ALL
SELECT * FROM seeded ANTI JOIN changed USING (order_id)
