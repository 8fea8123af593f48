SELECT cust_id AS customer_id, cust_name AS customer_name, email, address, country, segment,
       pricing_id
FROM bronze_customers
WHERE cust_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY loaded_at DESC, row_seq DESC) = 1
