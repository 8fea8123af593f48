WITH versions AS (
    SELECT * FROM ${daily_order_rows}
    WINDOW by_day AS (PARTITION BY order_id ORDER BY load_date)
    QUALIFY row_number() OVER by_day = 1
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER by_day
         OR order_date IS DISTINCT FROM lag(order_date) OVER by_day
         OR order_amount IS DISTINCT FROM lag(order_amount) OVER by_day
         OR status IS DISTINCT FROM lag(status) OVER by_day
)
SELECT order_id, customer_id, order_date, order_amount, status, load_date AS effective_date,
       lead(load_date) OVER (PARTITION BY order_id ORDER BY load_date) - 1 AS end_date,
       end_date IS NULL AS is_current
FROM versions
