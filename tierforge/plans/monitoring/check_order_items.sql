WITH found AS (
    SELECT 'order_exists' AS check_name, count(*) AS violations
    FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'product_exists', count(*) FROM lineitem ANTI JOIN part ON l_partkey = p_partkey
    UNION ALL
    SELECT 'unique_line', count(*) - count(DISTINCT (l_orderkey, l_linenumber)) FROM lineitem
)
SELECT check_name, (SELECT count(*) FROM lineitem) AS checked_rows, violations,
       violations = 0 AS passed
FROM found
