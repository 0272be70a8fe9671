-- Customer-month fact: distinct rows, previous row's MRR, change and movement label.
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
    FROM b)
SELECT * FROM fact
