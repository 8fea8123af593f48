SELECT cust_id, cust_name, email, address, country, segment, pricing_id,
       loaded_at::DATE AS load_date
FROM bronze_customers
WHERE cust_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cust_id, loaded_at::DATE ORDER BY loaded_at DESC, row_seq DESC
) = 1
