SELECT customer_id, max(discount_pct) AS discount_pct
FROM dim_discounts
WHERE discount_pct BETWEEN 0 AND 1
GROUP BY customer_id
