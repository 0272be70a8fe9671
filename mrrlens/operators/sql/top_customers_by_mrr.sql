-- The ten largest paying customers per month, ties kept.
WITH d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month WHERE mrr > 0),
r AS (SELECT month AS month_start, customer_id, mrr,
             CAST(RANK() OVER (PARTITION BY month ORDER BY mrr DESC) AS INTEGER) AS rank FROM d)
SELECT * FROM r WHERE rank <= 10
