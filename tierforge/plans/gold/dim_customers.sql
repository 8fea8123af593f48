WITH customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, country, segment
    FROM silver_customers
    WHERE is_current
    ORDER BY effective_date DESC, customer_name DESC NULLS LAST, country DESC NULLS LAST,
             segment DESC NULLS LAST
)
SELECT customers.*, coalesce(sum(order_amount), 0)::DECIMAL(15, 2) AS lifetime_value,
       max(order_date) AS last_order_date
FROM customers
LEFT JOIN (SELECT * FROM silver_orders WHERE is_current) USING (customer_id)
GROUP BY ALL
