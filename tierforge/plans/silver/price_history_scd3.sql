WITH daily AS (
    SELECT DISTINCT ON (product_id, load_date) product_id, price, loaded_at::DATE AS load_date
    FROM product_prices
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    ORDER BY loaded_at DESC, row_seq DESC
), changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY load_date) AS previous_price
    FROM daily
    QUALIFY price IS DISTINCT FROM previous_price
)
SELECT DISTINCT ON (product_id)
       product_id, price AS current_price, previous_price, load_date AS price_changed_date
FROM changes
ORDER BY load_date DESC
