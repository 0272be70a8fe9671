-- Spend attributed to customer ids with no customers record.
SELECT customer_id, count(*)::BIGINT AS cost_rows, CAST(COALESCE(sum(cac), 0) AS DECIMAL(22,2)) AS total_cac,
       EXISTS (SELECT 1 FROM customer_month m WHERE m.customer_id = a.customer_id) AS billed
FROM acquisition_cost a WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
