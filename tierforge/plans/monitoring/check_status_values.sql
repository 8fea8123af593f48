WITH seen AS (
    SELECT loaded_at::DATE AS load_date, status, count(*) AS found FROM bronze_orders GROUP BY ALL
), expected AS (
    SELECT DISTINCT load_date, true AS allowed,
           unnest(['pending', 'confirmed', 'shipped', 'delivered', 'cancelled']) AS status
    FROM seen
)
SELECT load_date, status, coalesce(found, 0) AS row_count,
       CASE WHEN found IS NULL THEN 'missing'
            WHEN allowed THEN 'present'
            WHEN status IS NULL THEN 'unset'
            ELSE 'invalid' END AS verdict,
       verdict NOT IN ('missing', 'invalid') AS passed
FROM seen
FULL JOIN expected USING (load_date, status)
