-- Customer-months with more than one row; distinct rows compare NULLs as equal.
SELECT customer_id, month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (plan_id, mrr)) AS BIGINT) AS distinct_rows
FROM customer_month GROUP BY customer_id, month HAVING COUNT(*) > 1
