SELECT customer_id, customer_name, country, segment, pricing_id, price_tier, sales_region,
       coalesce(discount_pct, 0)::DECIMAL(5, 4) AS discount_pct,
       (SELECT min(effective_date) FROM silver_customers AS history
        WHERE history.customer_id = latest.customer_id) AS customer_since
FROM ${latest_customer_rows} AS latest
LEFT JOIN pricing_master USING (pricing_id)
LEFT JOIN ${best_discounts} USING (customer_id)
