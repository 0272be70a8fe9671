-- Runs of paying rows in consecutive calendar months, with how each ended.
WITH d AS (SELECT DISTINCT customer_id, month, mrr FROM customer_month),
n AS (SELECT *, LEAD(month) OVER (PARTITION BY customer_id ORDER BY month) AS next_month FROM d),
p AS (SELECT *, (year(month) * 12 + month(month))
                 - ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month) AS g
      FROM n WHERE mrr > 0),
s AS (SELECT customer_id, g, min(month) AS spell_start, max(month) AS spell_end, count(*) AS months,
             arg_min(mrr, month) AS start_mrr, arg_max(mrr, month) AS end_mrr,
             (array_agg(next_month ORDER BY month DESC))[1] AS nxt
      FROM p GROUP BY customer_id, g)
SELECT customer_id, spell_start, spell_end, CAST(months AS INTEGER) AS months,
       CASE WHEN nxt IS NULL THEN 'open'
            WHEN nxt = CAST(spell_end + INTERVAL 1 MONTH AS DATE) THEN 'zero_row' ELSE 'gap' END AS end_reason,
       start_mrr, end_mrr
FROM s
