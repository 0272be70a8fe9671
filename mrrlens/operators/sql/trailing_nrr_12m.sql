-- Year-over-year retention of customers paying twelve calendar months earlier.
WITH d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month),
months AS (SELECT DISTINCT month FROM d),
base AS (SELECT customer_id, CAST(month + INTERVAL 12 MONTH AS DATE) AS m, mrr AS base_mrr FROM d WHERE mrr > 0),
cur AS (SELECT b.m, b.base_mrr, COALESCE(d.mrr, 0) AS cv FROM base b
        LEFT JOIN d ON d.customer_id = b.customer_id AND d.month = b.m),
agg AS (SELECT m, COUNT(*) AS bc, SUM(base_mrr) AS bm, SUM(cv) AS cm,
               SUM(GREATEST(LEAST(base_mrr, cv), 0)) AS rc FROM cur GROUP BY m)
SELECT x.month AS month_start, CAST(COALESCE(bc, 0) AS BIGINT) AS base_customers,
       CAST(COALESCE(bm, 0) AS BIGINT) AS base_mrr, CAST(COALESCE(cm, 0) AS BIGINT) AS current_mrr,
       CAST(COALESCE(rc, 0) AS BIGINT) AS retained_capped_mrr,
       cm::DOUBLE / NULLIF(bm, 0) AS nrr_12m, rc::DOUBLE / NULLIF(bm, 0) AS grr_12m
FROM months x JOIN months y ON y.month = CAST(x.month - INTERVAL 12 MONTH AS DATE)
LEFT JOIN agg ON agg.m = x.month
