SELECT loaded_at::DATE AS load_date, count(*) AS rows_before,
       count(*) FILTER (loaded_at >= TIMESTAMP '2024-02-26') AS rows_after,
       max(loaded_at) < TIMESTAMP '2024-02-26' AS dropped
FROM bronze_orders
GROUP BY 1
