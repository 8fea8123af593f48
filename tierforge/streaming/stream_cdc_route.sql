WITH messages AS ${order_messages}
SELECT log_seq, CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' ELSE 'delete' END AS route,
       order_id, ts_ms, old_image.amount AS before_amount, new_image.amount AS after_amount
FROM messages
WHERE usable
UNION ALL
SELECT log_seq, 'rejected', NULL, NULL, NULL, NULL FROM messages WHERE NOT usable
