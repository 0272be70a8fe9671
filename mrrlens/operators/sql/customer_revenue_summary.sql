-- One row per billed customer summarising the revenue history.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
b AS (SELECT *, COALESCE(LAG(mrr) OVER (PARTITION BY customer_id ORDER BY month), 0) AS p FROM d),
fact AS (
    SELECT customer_id, month AS month_start, plan_id, mrr,
           mrr > 0 AS is_active, mrr = 0 AS is_churn_month,
           CAST(p AS INTEGER) AS prev_mrr, CAST(mrr - p AS INTEGER) AS mrr_delta,
           CASE WHEN p = 0 AND mrr > 0 THEN 'New'
                WHEN p > 0 AND mrr = 0 THEN 'Churn'
                WHEN p = 0 AND mrr = 0 THEN 'Inactive'
                WHEN mrr > p THEN 'Expansion'
                WHEN mrr > 0 AND mrr < p THEN 'Contraction'
                WHEN mrr = p AND mrr > 0 THEN 'Flat'
                ELSE 'Other' END AS mrr_movement_type
    FROM b),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_start) AS i,
                  ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_start DESC) AS j FROM fact)
SELECT customer_id, MIN(month_start) AS first_month, MAX(month_start) AS last_month,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE mrr > 0) AS BIGINT) AS paying_months,
       CAST(SUM(mrr) AS BIGINT) AS lifetime_revenue,
       CAST(COUNT(*) FILTER (WHERE mrr_movement_type = 'Churn') AS BIGINT) AS churn_events,
       CAST(COUNT(*) FILTER (WHERE mrr_movement_type = 'New' AND i > 1) AS BIGINT) AS reactivations,
       MAX(CASE WHEN j = 1 THEN mrr END) AS current_mrr, MAX(mrr) AS max_mrr
FROM ranked GROUP BY customer_id
