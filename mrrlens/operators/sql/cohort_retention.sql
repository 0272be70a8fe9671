-- Signup-cohort grid of paying members, their MRR and retention ratios.
WITH c AS (SELECT DISTINCT customer_id, signup_month FROM customers),
d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month),
l AS (SELECT max(month) AS l FROM customer_month),
sizes AS (SELECT signup_month, count(*) AS cohort_size FROM c GROUP BY signup_month),
grid AS (SELECT signup_month, cohort_size,
                unnest(range(0, datediff('month', signup_month, (SELECT l FROM l)) + 1)) AS age
         FROM sizes WHERE signup_month <= (SELECT l FROM l)),
act AS (SELECT c.signup_month, datediff('month', c.signup_month, d.month) AS age,
               count(*) FILTER (WHERE d.mrr > 0) AS active, sum(d.mrr) AS mrr
        FROM d JOIN c USING (customer_id) GROUP BY 1, 2),
g AS (SELECT grid.signup_month, CAST(grid.age AS INTEGER) AS age_months, grid.cohort_size,
             COALESCE(act.active, 0) AS active_customers, COALESCE(act.mrr, 0) AS mrr
      FROM grid LEFT JOIN act ON act.signup_month = grid.signup_month AND act.age = grid.age)
SELECT signup_month, age_months, cohort_size::BIGINT AS cohort_size, active_customers::BIGINT AS active_customers,
       mrr::BIGINT AS mrr, active_customers::DOUBLE / cohort_size AS logo_retention,
       mrr::DOUBLE / NULLIF(max(CASE WHEN age_months = 0 THEN mrr END) OVER (PARTITION BY signup_month), 0)
           AS revenue_retention
FROM g
