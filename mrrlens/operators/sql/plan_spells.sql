-- Runs of consecutive rows on the same non-null plan, as validity intervals.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
h AS (SELECT *, LAG(plan_id) OVER w AS prev_plan, LEAD(month) OVER w AS next_month
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY month)),
r AS (SELECT *, SUM(CASE WHEN plan_id IS NOT NULL AND (prev_plan IS NULL OR prev_plan <> plan_id)
                         THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY month
                                                  ROWS UNBOUNDED PRECEDING) AS run
      FROM h)
SELECT customer_id, any_value(plan_id) AS plan_id, min(month) AS valid_from,
       (array_agg(next_month ORDER BY month DESC))[1] AS valid_to, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE plan_id IS NOT NULL GROUP BY customer_id, run
