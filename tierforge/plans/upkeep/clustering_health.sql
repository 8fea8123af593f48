WITH cells AS (
    SELECT source_file, unnest(['order_id', 'customer_id', 'order_date']) AS cluster_key,
           unnest([order_id, customer_id, order_date - DATE '1970-01-01']) AS cell
    FROM bronze_orders
), ranges AS (
    SELECT cluster_key, source_file, min(cell) AS low, max(cell) AS high
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY ALL
), files AS (
    SELECT own.cluster_key, count(*) - 1 AS overlap,
           count(*) FILTER (own.low BETWEEN other.low AND other.high) AS depth
    FROM ranges AS own
    JOIN ranges AS other
      ON other.cluster_key = own.cluster_key AND other.low <= own.high AND own.low <= other.high
    GROUP BY own.cluster_key, own.source_file
)
SELECT cluster_key, count(depth) AS file_count,
       ((200 * sum(overlap) + count(depth)) // nullif(2 * count(depth), 0) * 0.01)::DECIMAL(15, 2)
           AS avg_overlap,
       ((200 * sum(depth) + count(depth)) // nullif(2 * count(depth), 0) * 0.01)::DECIMAL(15, 2)
           AS avg_depth
FROM (VALUES ('order_id'), ('customer_id'), ('order_date')) AS candidates(cluster_key)
LEFT JOIN files USING (cluster_key)
GROUP BY cluster_key
