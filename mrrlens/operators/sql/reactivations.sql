-- New rows that are not the customer's first row, with the last paying month before.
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
r AS (SELECT f.*, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month_start) AS i FROM fact f)
SELECT r.customer_id, r.month_start AS reactivated_month, lp.month_start AS last_paying_month,
       CAST(datediff('month', lp.month_start, r.month_start) AS INTEGER) AS months_away,
       r.mrr AS returned_mrr, lp.mrr AS prior_mrr
FROM r LEFT JOIN LATERAL (
    SELECT f2.month_start, f2.mrr FROM fact f2
    WHERE f2.customer_id = r.customer_id AND f2.month_start < r.month_start AND f2.mrr > 0
    ORDER BY f2.month_start DESC LIMIT 1) lp ON TRUE
WHERE r.mrr_movement_type = 'New' AND r.i > 1
