-- Nearest-rank percentiles of paying MRR per month.
WITH d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month WHERE mrr > 0),
r AS (SELECT month, mrr, ROW_NUMBER() OVER (PARTITION BY month ORDER BY mrr) AS pos,
             COUNT(*) OVER (PARTITION BY month) AS n FROM d)
SELECT month AS month_start, CAST(MAX(n) AS BIGINT) AS paying_rows,
       MAX(CASE WHEN pos = CEIL(0.25 * n) THEN mrr END) AS p25,
       MAX(CASE WHEN pos = CEIL(0.5 * n) THEN mrr END) AS p50,
       MAX(CASE WHEN pos = CEIL(0.75 * n) THEN mrr END) AS p75,
       MAX(CASE WHEN pos = CEIL(0.9 * n) THEN mrr END) AS p90
FROM r GROUP BY month
