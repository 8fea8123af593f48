WITH bronze AS (
    SELECT loaded_at::DATE AS load_date, count(*) AS bronze_rows,
           100 * least(count(order_id), count(customer_id), count(order_date), count(order_amount),
                       count(status)) >= 98 * count(*) AS bronze_passed
    FROM bronze_orders
    GROUP BY 1
), silver AS (
    SELECT load_date, count(*) AS candidate_rows,
           100 * count(order_amount) >= 99 * count(*) AND 100 * count(status) >= 98 * count(*)
               AS silver_passed,
           1000 * (3 * count(*) + count(order_amount) + count(status)) > 995 * 5 * count(*)
               AS gold_passed
    FROM ${daily_order_rows}
    WHERE is_valid AND order_date IS NOT NULL
      AND customer_id IN (SELECT cust_id FROM bronze_customers)
    GROUP BY 1
), judged AS (
    SELECT *, CASE WHEN NOT bronze_passed THEN 'bronze'
                   WHEN silver_passed IS NOT TRUE THEN 'silver'
                   WHEN NOT gold_passed THEN 'gold' END AS stopped_at
    FROM bronze LEFT JOIN silver USING (load_date)
)
SELECT load_date, bronze_rows,
       CASE WHEN bronze_passed THEN coalesce(candidate_rows, 0) END AS silver_rows,
       CASE WHEN stopped_at IS NULL THEN candidate_rows ELSE 0 END AS published_rows,
       stopped_at
FROM judged
