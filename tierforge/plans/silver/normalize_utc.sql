-- DuckDB reads a repeated wall-clock time as the later instant. The offset of the day before gives
-- the earlier one, which is taken whenever it shows the same wall-clock time.
WITH readings AS (
    SELECT order_id, created_local, source_zone, zones.name AS known_zone,
           timezone(zones.name, created_local) AS later,
           timezone(zones.name, created_local - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS earlier
    FROM source_orders
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = source_zone
)
SELECT order_id, created_local, source_zone,
       timezone('UTC', if(timezone(known_zone, earlier) = created_local, earlier, later))
           AS created_utc,
       created_utc::DATE AS utc_date
FROM readings
