SELECT sales_region, count(DISTINCT customer_id) AS customer_count, count(*) AS order_count,
       sum(order_amount)::DECIMAL(20, 2) AS total_amount
FROM source_orders
LEFT JOIN ${latest_customer_rows} USING (customer_id)
LEFT JOIN pricing_master USING (pricing_id)
GROUP BY sales_region
