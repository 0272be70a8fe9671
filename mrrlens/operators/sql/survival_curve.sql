-- Kaplan-Meier survival of each customer's first paying spell.
WITH d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month),
n AS (SELECT *, LEAD(month) OVER (PARTITION BY customer_id ORDER BY month) AS nm FROM d),
p AS (SELECT *, (year(month) * 12 + month(month))
                 - ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month) AS g FROM n WHERE mrr > 0),
s AS (SELECT customer_id, min(month) AS st, count(*) AS len,
             (array_agg(nm ORDER BY month DESC))[1] = CAST(max(month) + INTERVAL 1 MONTH AS DATE) AS ev
      FROM p GROUP BY customer_id, g),
f AS (SELECT * FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY st) = 1),
ages AS (SELECT unnest(range(1, (SELECT max(len) FROM f) + 1)) AS a),
k AS (SELECT a, (SELECT count(*) FROM f WHERE len >= a) AS at_risk,
             (SELECT count(*) FROM f WHERE len = a AND COALESCE(ev, false)) AS events FROM ages)
SELECT CAST(a AS INTEGER) AS age_months, at_risk::BIGINT AS at_risk, events::BIGINT AS events,
       exp(SUM(ln(CASE WHEN at_risk > 0 THEN 1 - events::DOUBLE / at_risk ELSE 1 END))
           OVER (ORDER BY a ROWS UNBOUNDED PRECEDING)) AS survival
FROM k
