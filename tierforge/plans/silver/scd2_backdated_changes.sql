WITH daily AS (
    SELECT DISTINCT ON (order_id, effective_date)
           order_id, order_amount, updated_at::DATE AS effective_date
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, loaded_at DESC, row_seq DESC
), versions AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY order_id ORDER BY effective_date)
    QUALIFY row_number() OVER by_day = 1
         OR order_amount IS DISTINCT FROM lag(order_amount) OVER by_day
)
SELECT *, lead(effective_date) OVER (PARTITION BY order_id ORDER BY effective_date) - 1 AS end_date,
       end_date IS NULL AS is_current
FROM versions
