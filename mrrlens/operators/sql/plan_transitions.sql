-- Moves between plans over consecutive paying rows, labelled by list price.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
h AS (SELECT d.*, LAG(plan_id) OVER w AS pp, LAG(mrr) OVER w AS pm
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY month)),
t AS (SELECT pp AS from_plan_id, plan_id AS to_plan_id, count(*) AS n FROM h
      WHERE mrr > 0 AND pm > 0 GROUP BY pp, plan_id)
SELECT from_plan_id, to_plan_id, n::BIGINT AS transitions,
       CASE WHEN a.monthly_price IS NULL OR b.monthly_price IS NULL THEN NULL
            WHEN b.monthly_price > a.monthly_price THEN 'upgrade'
            WHEN b.monthly_price < a.monthly_price THEN 'downgrade' ELSE 'unchanged' END AS change_type
FROM t LEFT JOIN plans a ON a.plan_id = t.from_plan_id LEFT JOIN plans b ON b.plan_id = t.to_plan_id
