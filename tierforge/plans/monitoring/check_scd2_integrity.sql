WITH versions AS (SELECT order_id AS id, * FROM silver_orders)
SELECT * RENAME (id AS order_id) FROM ${history_faults}
