-- One merge per day, each on the table that the day before left.
WITH RECURSIVE loads AS (
    SELECT * FROM ${daily_order_rows} WHERE is_valid
), history AS (
    SELECT DATE '2026-02-12' AS through, order_id, customer_id, order_date, order_amount, status,
           effective_date, end_date, is_current
    FROM silver_orders
    -- A row without an order keeps the days going while the table is empty.
    UNION ALL
    SELECT DATE '2026-02-12', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    UNION ALL
    (
        WITH met AS (
            SELECT history.*,
                   is_current AND loads.order_id IS NOT NULL
                       AND loads.order_amount IS DISTINCT FROM history.order_amount AS closes
            FROM history
            LEFT JOIN loads ON loads.order_id = history.order_id AND load_date = through + 1
            WHERE through < DATE '2026-02-26'
        )
        SELECT through + 1, order_id, customer_id, order_date, order_amount, status, effective_date,
               CASE WHEN closes THEN through ELSE end_date END,
               CASE WHEN closes THEN false ELSE is_current END
        FROM met
        UNION ALL
        SELECT load_date, order_id, customer_id, order_date, order_amount, status, load_date,
               NULL, true
        FROM loads
        ANTI JOIN (SELECT order_id FROM met WHERE is_current AND NOT closes) USING (order_id)
        WHERE load_date IN (SELECT through + 1 FROM met WHERE order_id IS NULL)
    )
)
SELECT * EXCLUDE (through) FROM history WHERE through = DATE '2026-02-26' AND order_id IS NOT NULL
