-- Staged customer-month rows: every raw row with the churn-month flag.
SELECT customer_id, month, plan_id, mrr, mrr = 0 AS is_churn_month FROM customer_month
