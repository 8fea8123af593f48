SELECT DISTINCT ON (order_id)
       order_id, placed.customer_id, order_date, order_amount, address, segment, effective_date
FROM source_orders AS placed
LEFT JOIN silver_customers AS history
       ON history.customer_id = placed.customer_id
      AND order_date BETWEEN effective_date AND coalesce(end_date, DATE 'infinity')
ORDER BY effective_date DESC, address DESC NULLS LAST, segment DESC NULLS LAST
