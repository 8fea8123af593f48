WITH latest AS ${latest_customer_rows}
SELECT customer_id, latest.customer_name, latest.email, stored.address, latest.country,
       stored.segment, stored.pricing_id, effective_date, end_date, is_current
FROM silver_customers AS stored
JOIN latest USING (customer_id)
UNION ALL
SELECT * EXCLUDE (updated_at) FROM silver_customers ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT *, DATE '2026-02-26', NULL, true FROM latest ANTI JOIN silver_customers USING (customer_id)
