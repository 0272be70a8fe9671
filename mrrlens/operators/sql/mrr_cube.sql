-- Paying customers and MRR for every subset of month, plan and canonical channel.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month WHERE mrr > 0),
c AS (SELECT DISTINCT customer_id, acquisition_channel FROM customers),
y AS (SELECT d.month AS month_start, d.plan_id,
             CASE WHEN c.customer_id IS NULL THEN 'Unknown' ELSE CASE lower(regexp_replace(regexp_replace(c.acquisition_channel, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) WHEN 'paid search' THEN 'Paid Search' WHEN 'outbound' THEN 'Outbound' WHEN 'referral' THEN 'Referral' WHEN 'content' THEN 'Content' WHEN 'partners' THEN 'Partners' ELSE 'Unknown' END END AS channel,
             d.mrr
      FROM d LEFT JOIN c USING (customer_id))
SELECT month_start, plan_id, channel, CAST(GROUPING(month_start, plan_id, channel) AS INTEGER) AS grouping_level,
       count(*)::BIGINT AS paying_customers, sum(mrr)::BIGINT AS mrr
FROM y GROUP BY CUBE (month_start, plan_id, channel)
