WITH versions AS (SELECT customer_id AS id, * FROM silver_customers)
SELECT * RENAME (id AS customer_id) FROM ${history_faults}
