-- Plan and customer keys that are NULL or repeated.
SELECT 'plans' AS table_name, plan_id AS key_value, count(*)::BIGINT AS rows,
       count(DISTINCT (plan_id, plan_name, monthly_price))::BIGINT AS distinct_rows
FROM plans GROUP BY plan_id HAVING count(*) > 1 OR plan_id IS NULL
UNION ALL
SELECT 'customers', customer_id, count(*)::BIGINT,
       count(DISTINCT (customer_id, signup_month, acquisition_channel, initial_plan_id))::BIGINT
FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
