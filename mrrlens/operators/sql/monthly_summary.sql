-- Distinct paying customers and total MRR per month, from rows as delivered.
SELECT month,
       CAST(COUNT(DISTINCT CASE WHEN mrr > 0 THEN customer_id END) AS BIGINT) AS active_customers,
       CAST(SUM(mrr) AS BIGINT) AS total_mrr
FROM customer_month GROUP BY month
