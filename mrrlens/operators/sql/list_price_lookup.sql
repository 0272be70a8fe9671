-- Each distinct snapshot row with its plan's list price.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month)
SELECT d.customer_id, d.month, d.plan_id, d.mrr, p.monthly_price FROM d LEFT JOIN plans p ON p.plan_id = d.plan_id
