-- Arrival delay of each change after its month ends, per corrected month.
WITH c AS (SELECT DISTINCT * FROM customer_month_changes),
x AS (SELECT month, (epoch_us(loaded_at) - epoch_us(CAST(month + INTERVAL 1 MONTH AS TIMESTAMPTZ))) / 86400000000.0 AS dd
      FROM c)
SELECT month, count(*)::BIGINT AS changes, count(*) FILTER (WHERE dd <= 7)::BIGINT AS within_7_days,
       count(*) FILTER (WHERE dd <= 30)::BIGINT AS within_30_days, count(*) FILTER (WHERE dd > 30)::BIGINT AS later,
       max(dd) AS max_delay_days
FROM x GROUP BY month
