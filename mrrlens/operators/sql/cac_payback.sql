-- Months until each cohort's cumulative MRR covers its acquisition spend.
WITH c AS (SELECT DISTINCT customer_id, signup_month FROM customers),
d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month),
l AS (SELECT max(month) AS l FROM customer_month),
sizes AS (SELECT signup_month, count(*) AS n FROM c GROUP BY signup_month),
spend AS (SELECT c.signup_month, sum(a.cac) AS s FROM acquisition_cost a JOIN c USING (customer_id)
          GROUP BY c.signup_month),
grid AS (SELECT signup_month, unnest(range(0, datediff('month', signup_month, (SELECT l FROM l)) + 1)) AS age
         FROM sizes WHERE signup_month <= (SELECT l FROM l)),
act AS (SELECT c.signup_month, datediff('month', c.signup_month, d.month) AS age, sum(d.mrr) AS mrr
        FROM d JOIN c USING (customer_id) GROUP BY 1, 2),
cum AS (SELECT grid.signup_month, grid.age,
               SUM(COALESCE(act.mrr, 0)) OVER (PARTITION BY grid.signup_month ORDER BY grid.age) AS cm
        FROM grid LEFT JOIN act ON act.signup_month = grid.signup_month AND act.age = grid.age)
SELECT sizes.signup_month, sizes.n::BIGINT AS cohort_size,
       CAST(COALESCE(spend.s, 0) AS DECIMAL(22,2)) AS cohort_spend,
       CAST(CASE WHEN COALESCE(spend.s, 0) = 0 THEN 0
                 ELSE (SELECT min(age) FROM cum WHERE cum.signup_month = sizes.signup_month
                       AND cum.cm >= spend.s) END AS INTEGER) AS payback_age_months
FROM sizes LEFT JOIN spend USING (signup_month)
