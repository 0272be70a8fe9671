-- Null counts of every required source column.
SELECT 'plans' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows FROM (
    SELECT 'plan_id' AS c, COUNT(*) FILTER (WHERE plan_id IS NULL) AS n FROM plans
    UNION ALL SELECT 'plan_name', COUNT(*) FILTER (WHERE plan_name IS NULL) FROM plans
    UNION ALL SELECT 'monthly_price', COUNT(*) FILTER (WHERE monthly_price IS NULL) FROM plans)
UNION ALL SELECT 'customers', c, CAST(n AS BIGINT) FROM (
    SELECT 'customer_id' AS c, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n FROM customers
    UNION ALL SELECT 'signup_month', COUNT(*) FILTER (WHERE signup_month IS NULL) FROM customers
    UNION ALL SELECT 'acquisition_channel', COUNT(*) FILTER (WHERE acquisition_channel IS NULL) FROM customers
    UNION ALL SELECT 'initial_plan_id', COUNT(*) FILTER (WHERE initial_plan_id IS NULL) FROM customers)
UNION ALL SELECT 'customer_month', c, CAST(n AS BIGINT) FROM (
    SELECT 'customer_id' AS c, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n FROM customer_month
    UNION ALL SELECT 'month', COUNT(*) FILTER (WHERE month IS NULL) FROM customer_month
    UNION ALL SELECT 'mrr', COUNT(*) FILTER (WHERE mrr IS NULL) FROM customer_month)
UNION ALL SELECT 'acquisition_cost', c, CAST(n AS BIGINT) FROM (
    SELECT 'customer_id' AS c, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n FROM acquisition_cost
    UNION ALL SELECT 'acquisition_channel', COUNT(*) FILTER (WHERE acquisition_channel IS NULL) FROM acquisition_cost
    UNION ALL SELECT 'signup_month', COUNT(*) FILTER (WHERE signup_month IS NULL) FROM acquisition_cost
    UNION ALL SELECT 'cac', COUNT(*) FILTER (WHERE cac IS NULL) FROM acquisition_cost)
