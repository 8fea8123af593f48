SELECT source_file, line_no, order_id, customer_id, order_date, order_amount,
       coalesce(status, 'pending') AS status,
       nullif(concat_ws(
           ',',
           if(fields[1] IS NOT NULL AND order_id IS NULL, 'order_id', NULL),
           if(fields[2] IS NOT NULL AND customer_id IS NULL, 'customer_id', NULL),
           if(fields[3] IS NOT NULL AND order_date IS NULL, 'order_date', NULL),
           if(fields[4] IS NOT NULL AND order_amount IS NULL, 'order_amount', NULL)
       ), '') AS failed_casts
FROM ${csv_order_lines}
JOIN ${csv_line_fields} USING (source_file, line_no, malformed)
WHERE NOT malformed
