-- Paying customers and MRR per month and plan, and each plan's share of paying customers.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month WHERE mrr > 0),
g AS (SELECT month AS month_start, plan_id, COUNT(*) AS n, SUM(mrr) AS m FROM d GROUP BY month, plan_id)
SELECT month_start, plan_id, CAST(n AS BIGINT) AS active_customers, CAST(m AS BIGINT) AS mrr,
       n::DOUBLE / SUM(n) OVER (PARTITION BY month_start) AS customer_share
FROM g
