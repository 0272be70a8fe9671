-- The five earliest months of the monthly summary.
SELECT month, CAST(COUNT(DISTINCT CASE WHEN mrr > 0 THEN customer_id END) AS BIGINT) AS active_customers,
       CAST(SUM(mrr) AS BIGINT) AS total_mrr
FROM customer_month GROUP BY month ORDER BY month LIMIT 5
