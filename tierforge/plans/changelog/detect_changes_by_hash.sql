WITH stored AS (
    SELECT customer_id, customer_name, email, address, country, segment, pricing_id
    FROM silver_customers
    WHERE is_current
)
SELECT *, if(customer_id IN (SELECT customer_id FROM stored), 'changed', 'new') AS change_type
FROM (SELECT * FROM ${latest_customer_rows} EXCEPT SELECT * FROM stored)
