-- Cumulative revenue and acquisition spend per member, by cohort and age.
WITH c AS (SELECT DISTINCT customer_id, signup_month FROM customers),
d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month),
l AS (SELECT max(month) AS l FROM customer_month),
sizes AS (SELECT signup_month, count(*) AS n FROM c GROUP BY signup_month),
spend AS (SELECT c.signup_month, sum(a.cac) AS s FROM acquisition_cost a JOIN c USING (customer_id) GROUP BY 1),
grid AS (SELECT signup_month, n, unnest(range(0, datediff('month', signup_month, (SELECT l FROM l)) + 1)) AS age
         FROM sizes WHERE signup_month <= (SELECT l FROM l)),
act AS (SELECT c.signup_month, datediff('month', c.signup_month, d.month) AS age, sum(d.mrr) AS mrr
        FROM d JOIN c USING (customer_id) GROUP BY 1, 2),
cum AS (SELECT grid.signup_month, grid.age, grid.n,
               SUM(COALESCE(act.mrr, 0)) OVER (PARTITION BY grid.signup_month ORDER BY grid.age) AS cm
        FROM grid LEFT JOIN act ON act.signup_month = grid.signup_month AND act.age = grid.age)
SELECT cum.signup_month, CAST(age AS INTEGER) AS age_months, n::BIGINT AS cohort_size, cm::BIGINT AS cumulative_mrr,
       cm::DOUBLE / n AS revenue_per_customer, COALESCE(spend.s, 0)::DOUBLE / n AS spend_per_customer
FROM cum LEFT JOIN spend USING (signup_month)
