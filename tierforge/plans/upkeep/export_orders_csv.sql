SELECT order_id, customer_id, order_date, order_amount, status, note, updated_at FROM source_orders
