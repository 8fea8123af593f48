SELECT source_file, column_name, row_count
FROM (
    SELECT source_file, count(*) AS row_count,
           unnest(['order_id', 'customer_id', 'order_date', 'order_amount', 'status'])
               AS column_name,
           unnest([count(order_id), count(customer_id), count(order_date), count(order_amount),
                   count(status)]) AS filled
    FROM bronze_orders
    GROUP BY source_file
)
WHERE filled = 0
