-- Cost profile per channel text as delivered.
SELECT acquisition_channel, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COALESCE(SUM(cac), 0) AS DECIMAL(22,2)) AS total_spend,
       MIN(cac) AS min_cac, AVG(cac)::DOUBLE AS avg_cac, MAX(cac) AS max_cac
FROM acquisition_cost GROUP BY acquisition_channel
