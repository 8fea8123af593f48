WITH objects AS (
    SELECT log_seq, received_at,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
               AS body
    FROM order_cdc_log
), parsed AS (
    SELECT log_seq, received_at, body ->> 'op' AS op,
           TRY_CAST(regexp_extract(json_extract(body, '$.ts_ms'), '^-?\d+$') AS BIGINT) AS ts_ms,
           [{
               order_id:
                   TRY_CAST(regexp_extract(json_extract(side, '$.order_id'), '^-?\d+$') AS BIGINT),
               customer_id:
                   TRY_CAST(regexp_extract(side ->> 'customer_id', '^[+-]?\d+$') AS BIGINT),
               order_date:
                   TRY_CAST(regexp_extract(side ->> 'order_date', '^\d{4}-\d\d-\d\d$') AS DATE),
               amount:
                   TRY_CAST(regexp_extract(side ->> 'amount', '^[-+.\deE]+$') AS DECIMAL(10, 2)),
               status: CASE WHEN json_type(side, '$.status') = 'VARCHAR' THEN side ->> 'status' END
           } FOR side IN [json_extract(body, '$.before'), json_extract(body, '$.after')]] AS images
    FROM objects
), chosen AS (
    SELECT *, CASE WHEN op = 'd' THEN images[1] ELSE images[2] END AS image FROM parsed
)
SELECT log_seq, received_at, op, ts_ms, image.*, images[1] AS old_image, images[2] AS new_image,
       (op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL AND image.order_id IS NOT NULL) IS TRUE
           AS usable
FROM chosen
