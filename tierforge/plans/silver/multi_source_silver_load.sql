WITH prices AS (
    SELECT DISTINCT ON (product_id) product_id, price AS list_price
    FROM product_prices
    WHERE price IS NOT NULL
    ORDER BY loaded_at DESC, row_seq DESC
)
SELECT order_id, customer_id, product_id, order_date, order_amount, status, customer_name, country,
       segment, price_tier, list_price
FROM source_orders
LEFT JOIN ${latest_customer_rows} USING (customer_id)
LEFT JOIN pricing_master USING (pricing_id)
LEFT JOIN prices USING (product_id)
WHERE (order_amount <= 0 OR order_date > DATE '2026-02-26') IS NOT TRUE
