-- Signups by initial plan and their share.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT initial_plan_id, count(*)::BIGINT AS signups, count(*)::DOUBLE / (SELECT count(*) FROM c) AS share
FROM c GROUP BY initial_plan_id
