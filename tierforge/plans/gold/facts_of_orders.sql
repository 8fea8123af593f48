-- The facts of a relation named chosen_orders.
SELECT order_id, customer_id, order_date, date_trunc('month', order_date)::DATE AS month_year,
       order_amount,
       round(order_amount * coalesce(discount_pct, 0), 2)::DECIMAL(10, 2) AS discount_amount,
       (order_amount - discount_amount)::DECIMAL(10, 2) AS net_amount,
       status
FROM chosen_orders
LEFT JOIN ${best_discounts} USING (customer_id)
