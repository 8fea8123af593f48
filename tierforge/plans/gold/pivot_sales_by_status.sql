SELECT date_trunc('month', order_date)::DATE AS month_year,
       sum(order_amount) FILTER (status = 'pending')::DECIMAL(20, 2) AS pending,
       sum(order_amount) FILTER (status = 'confirmed')::DECIMAL(20, 2) AS confirmed,
       sum(order_amount) FILTER (status = 'shipped')::DECIMAL(20, 2) AS shipped,
       sum(order_amount) FILTER (status = 'delivered')::DECIMAL(20, 2) AS delivered,
       sum(order_amount) FILTER (status = 'cancelled')::DECIMAL(20, 2) AS cancelled,
       sum(order_amount) FILTER (
           status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled') IS NOT TRUE
       )::DECIMAL(20, 2) AS other_status
FROM source_orders
GROUP BY 1
