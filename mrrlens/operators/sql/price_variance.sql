-- Billed MRR against list price per month and plan.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month WHERE mrr > 0)
SELECT d.month AS month_start, d.plan_id, count(*)::BIGINT AS rows, sum(d.mrr)::BIGINT AS billed_mrr,
       sum(p.monthly_price)::BIGINT AS list_mrr, (sum(p.monthly_price) - sum(d.mrr))::BIGINT AS discount,
       count(*) FILTER (WHERE d.mrr < p.monthly_price)::BIGINT AS rows_below_list,
       count(*) FILTER (WHERE d.mrr > p.monthly_price)::BIGINT AS rows_above_list
FROM d JOIN plans p ON p.plan_id = d.plan_id GROUP BY 1, 2
