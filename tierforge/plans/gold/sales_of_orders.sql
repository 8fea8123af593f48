-- The monthly aggregate of a relation named chosen_orders.
SELECT date_trunc('month', order_date)::DATE AS month_year, customer_id,
       count(*) AS total_orders,
       sum(order_amount)::DECIMAL(15, 2) AS total_amount,
       ${mean_order_amount} AS avg_order_size
FROM chosen_orders
GROUP BY 1, 2
