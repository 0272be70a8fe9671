-- Customers starting on a zero-price plan and how many later pay, by start month.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
f AS (SELECT customer_id, min(month) AS start_month, (array_agg(plan_id ORDER BY month))[1] AS start_plan FROM d
      GROUP BY customer_id),
free AS (SELECT f.* FROM f JOIN plans p ON p.plan_id = f.start_plan WHERE p.monthly_price = 0),
conv AS (SELECT free.customer_id, free.start_month,
                (SELECT min(month) FROM d WHERE d.customer_id = free.customer_id
                 AND d.month > free.start_month AND d.mrr > 0) AS paid FROM free)
SELECT start_month, count(*)::BIGINT AS free_starts, count(paid)::BIGINT AS converted,
       count(paid)::DOUBLE / count(*) AS conversion_rate,
       avg(datediff('month', start_month, paid)) AS avg_months_to_convert
FROM conv GROUP BY start_month
