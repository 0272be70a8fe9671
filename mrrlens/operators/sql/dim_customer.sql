-- One row per distinct customers row.
SELECT DISTINCT customer_id, signup_month, acquisition_channel, initial_plan_id FROM customers
