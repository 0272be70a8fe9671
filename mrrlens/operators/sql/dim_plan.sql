-- The plan catalogue keyed by plan id, names copied exactly.
SELECT plan_id, plan_name, monthly_price FROM plans
