-- Expansion and contraction MRR per month split by whether the plan changed.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
h AS (SELECT d.*, COALESCE(LAG(mrr) OVER w, 0) AS p, LAG(plan_id) OVER w AS pp
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY month)),
x AS (SELECT month, mrr - p AS delta, plan_id IS DISTINCT FROM pp AS changed,
             CASE WHEN p = 0 AND mrr > 0 THEN 'New' WHEN p > 0 AND mrr = 0 THEN 'Churn'
                  WHEN p = 0 AND mrr = 0 THEN 'Inactive' WHEN mrr > p THEN 'Expansion'
                  WHEN mrr > 0 AND mrr < p THEN 'Contraction' WHEN mrr = p AND mrr > 0 THEN 'Flat'
                  ELSE 'Other' END AS label
      FROM h)
SELECT month AS month_start,
       COALESCE(sum(delta) FILTER (WHERE label = 'Expansion' AND changed), 0)::BIGINT AS expansion_plan_change_mrr,
       COALESCE(sum(delta) FILTER (WHERE label = 'Expansion' AND NOT changed), 0)::BIGINT AS expansion_same_plan_mrr,
       COALESCE(sum(-delta) FILTER (WHERE label = 'Contraction' AND changed), 0)::BIGINT AS contraction_plan_change_mrr,
       COALESCE(sum(-delta) FILTER (WHERE label = 'Contraction' AND NOT changed), 0)::BIGINT AS contraction_same_plan_mrr
FROM x GROUP BY month
