SELECT order_id, customer_id, order_date, order_amount, status FROM source_orders
EXCEPT
SELECT order_id, customer_id, order_date, order_amount, status FROM legacy_orders
