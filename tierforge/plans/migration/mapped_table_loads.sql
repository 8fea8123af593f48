SELECT 'silver.orders' AS target_table, order_id, customer_id, NULL::TEXT AS name FROM bronze_orders
UNION ALL
SELECT 'silver.customers', NULL, cust_id, cust_name FROM bronze_customers
