-- Signups per month and their running total.
WITH c AS (SELECT DISTINCT * FROM customers),
m AS (SELECT signup_month, COUNT(*) AS signups FROM c GROUP BY signup_month)
SELECT signup_month, CAST(signups AS BIGINT) AS signups,
       CAST(SUM(signups) OVER (ORDER BY signup_month) AS BIGINT) AS cumulative_signups
FROM m
