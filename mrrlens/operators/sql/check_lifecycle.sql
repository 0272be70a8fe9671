-- Lifecycle rule violations, one row per customer, month and rule.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
c AS (SELECT DISTINCT customer_id, signup_month FROM customers),
latest AS (SELECT max(month) AS l FROM d),
h AS (SELECT d.*, LAG(month) OVER w AS pm, LAG(mrr) OVER w AS pmrr, LAG(plan_id) OVER w AS pplan,
             LEAD(month) OVER w AS nm
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT h.customer_id, h.month, 'first_not_at_signup' AS rule FROM h JOIN c USING (customer_id)
 WHERE h.pm IS NULL AND h.month <> c.signup_month
UNION ALL SELECT customer_id, month, 'skipped_month' FROM h
 WHERE pm IS NOT NULL AND pm < CAST(month - INTERVAL 1 MONTH AS DATE) AND pmrr <> 0
UNION ALL SELECT customer_id, month, 'row_after_cancel' FROM h
 WHERE pm IS NOT NULL AND pmrr = 0 AND pplan IS NULL
UNION ALL SELECT customer_id, month, 'open_end' FROM h, latest
 WHERE nm IS NULL AND mrr > 0 AND month < latest.l
UNION ALL SELECT customer_id, month, 'plan_mrr_mismatch' FROM h
 WHERE (plan_id IS NULL AND mrr <> 0) OR (mrr = 0 AND plan_id IS NOT NULL)
