-- Share of MRR held by the 10 and the top 1% largest customers, and the HHI.
WITH d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month WHERE mrr > 0),
r AS (SELECT month, mrr, ROW_NUMBER() OVER (PARTITION BY month ORDER BY mrr DESC) AS pos,
             COUNT(*) OVER (PARTITION BY month) AS n, SUM(mrr) OVER (PARTITION BY month) AS total FROM d)
SELECT month AS month_start, max(n)::BIGINT AS paying_customers, max(total)::BIGINT AS total_mrr,
       SUM(mrr) FILTER (WHERE pos <= 10)::DOUBLE / max(total) AS top10_share,
       SUM(mrr) FILTER (WHERE pos <= CEIL(n / 100.0))::DOUBLE / max(total) AS top1pct_share,
       SUM((mrr::DOUBLE / total) * (mrr::DOUBLE / total)) AS hhi
FROM r GROUP BY month
