WITH versions AS (
    SELECT * FROM ${daily_order_rows}
    WHERE is_valid
    WINDOW by_day AS (PARTITION BY order_id ORDER BY load_date)
    QUALIFY row_number() OVER by_day = 1
         OR order_amount IS DISTINCT FROM lag(order_amount) OVER by_day
), chosen_orders AS (
    SELECT DISTINCT ON (order_id) * FROM versions ORDER BY load_date DESC
)
SELECT * FROM ${sales_of_orders}
