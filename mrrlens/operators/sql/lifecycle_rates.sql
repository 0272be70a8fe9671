-- Whole-history churn rate, plan change rate and upgrade share.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
h AS (SELECT d.*, COALESCE(LAG(mrr) OVER w, 0) AS pm, LAG(plan_id) OVER w AS pp
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY month)),
x AS (SELECT h.*, p1.monthly_price AS price, p0.monthly_price AS prev_price,
             (pm > 0 AND mrr > 0 AND pp IS DISTINCT FROM h.plan_id) AS changed
      FROM h LEFT JOIN plans p1 ON p1.plan_id = h.plan_id LEFT JOIN plans p0 ON p0.plan_id = h.pp),
c AS (SELECT count(*) FILTER (WHERE pm > 0) AS e, count(*) FILTER (WHERE pm > 0 AND mrr = 0) AS ch,
             count(*) FILTER (WHERE pm > 0 AND mrr > 0) AS r, count(*) FILTER (WHERE changed) AS pc,
             count(*) FILTER (WHERE changed AND price > prev_price) AS up FROM x)
SELECT e::BIGINT AS existing_months, ch::BIGINT AS churn_months, ch::DOUBLE / NULLIF(e, 0) AS churn_rate,
       r::BIGINT AS retained_months, pc::BIGINT AS plan_changes, pc::DOUBLE / NULLIF(r, 0) AS plan_change_rate,
       up::BIGINT AS upgrades, up::DOUBLE / NULLIF(pc, 0) AS upgrade_share
FROM c
