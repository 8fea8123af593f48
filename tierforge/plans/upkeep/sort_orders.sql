SELECT order_id, status, order_date, order_amount,
       row_number() OVER (
           ORDER BY status NULLS LAST, order_date DESC NULLS LAST, order_amount NULLS FIRST,
                    order_id
       ) AS sort_position
FROM source_orders
