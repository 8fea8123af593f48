SELECT customer_id, customer_name, address, country, segment, effective_date, end_date
FROM silver_customers
WHERE DATE '2025-10-15' BETWEEN effective_date AND coalesce(end_date, DATE '2025-10-15')
