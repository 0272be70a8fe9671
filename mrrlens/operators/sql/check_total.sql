-- Signups summed over signup months against distinct customers.
SELECT e AS expected, a AS actual, a - e AS difference, a = e AS matches
FROM (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS e, CAST(COUNT(*) AS BIGINT) AS a FROM customers)
