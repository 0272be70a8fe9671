-- Billed customers with no customers record.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month)
SELECT customer_id, count(*)::BIGINT AS rows, min(month) AS first_month, max(month) AS last_month,
       sum(mrr)::BIGINT AS total_mrr,
       EXISTS (SELECT 1 FROM acquisition_cost a WHERE a.customer_id = d.customer_id) AS has_cost_row
FROM d WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
