WITH chosen_orders AS (SELECT * FROM silver_orders WHERE is_current)
SELECT * FROM ${sales_of_orders}
