WITH daily AS (
    SELECT DISTINCT ON (order_id, load_date)
           order_id, customer_id, order_date, amount AS order_amount, status,
           received_at::DATE AS load_date
    FROM ${order_messages}
    WHERE op IN ('c', 'u') AND order_id IS NOT NULL
    ORDER BY log_seq DESC
), versions AS (
    SELECT * FROM daily
    WHERE (order_amount <= 0 OR order_date > load_date) IS NOT TRUE
    WINDOW by_day AS (PARTITION BY order_id ORDER BY load_date)
    QUALIFY row_number() OVER by_day = 1
         OR order_amount IS DISTINCT FROM lag(order_amount) OVER by_day
), chosen_orders AS (
    SELECT DISTINCT ON (order_id) * FROM versions ORDER BY load_date DESC
)
SELECT * FROM ${facts_of_orders}
