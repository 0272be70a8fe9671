-- Cohort grid per signup month and canonical channel.
WITH c AS (SELECT DISTINCT customer_id, signup_month, CASE lower(regexp_replace(regexp_replace(acquisition_channel, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) WHEN 'paid search' THEN 'Paid Search' WHEN 'outbound' THEN 'Outbound' WHEN 'referral' THEN 'Referral' WHEN 'content' THEN 'Content' WHEN 'partners' THEN 'Partners' ELSE 'Unknown' END AS channel FROM customers),
d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month),
l AS (SELECT max(month) AS l FROM customer_month),
sizes AS (SELECT signup_month, channel, count(*) AS n FROM c GROUP BY 1, 2),
grid AS (SELECT signup_month, channel, n,
                unnest(range(0, datediff('month', signup_month, (SELECT l FROM l)) + 1)) AS age
         FROM sizes WHERE signup_month <= (SELECT l FROM l)),
act AS (SELECT c.signup_month, c.channel, datediff('month', c.signup_month, d.month) AS age,
               count(*) FILTER (WHERE d.mrr > 0) AS a, sum(d.mrr) AS m
        FROM d JOIN c USING (customer_id) GROUP BY 1, 2, 3)
SELECT grid.signup_month, grid.channel, CAST(grid.age AS INTEGER) AS age_months, grid.n::BIGINT AS cohort_size,
       COALESCE(act.a, 0)::BIGINT AS active_customers, COALESCE(act.m, 0)::BIGINT AS mrr
FROM grid LEFT JOIN act ON act.signup_month = grid.signup_month AND act.channel = grid.channel AND act.age = grid.age
