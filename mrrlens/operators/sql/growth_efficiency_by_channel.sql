-- Monthly spend, new customers and CAC per canonical channel.
WITH d AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
b AS (SELECT *, COALESCE(LAG(mrr) OVER (PARTITION BY customer_id ORDER BY month), 0) AS p FROM d),
fact AS (
    SELECT customer_id, month AS month_start, plan_id, mrr,
           mrr > 0 AS is_active, mrr = 0 AS is_churn_month,
           CAST(p AS INTEGER) AS prev_mrr, CAST(mrr - p AS INTEGER) AS mrr_delta,
           CASE WHEN p = 0 AND mrr > 0 THEN 'New'
                WHEN p > 0 AND mrr = 0 THEN 'Churn'
                WHEN p = 0 AND mrr = 0 THEN 'Inactive'
                WHEN mrr > p THEN 'Expansion'
                WHEN mrr > 0 AND mrr < p THEN 'Contraction'
                WHEN mrr = p AND mrr > 0 THEN 'Flat'
                ELSE 'Other' END AS mrr_movement_type
    FROM b),
c AS (SELECT DISTINCT customer_id, acquisition_channel FROM customers),
months AS (SELECT DISTINCT month_start FROM fact),
chans AS (SELECT unnest(['Paid Search', 'Outbound', 'Referral', 'Content', 'Partners', 'Unknown']) AS channel),
spend AS (SELECT signup_month AS month_start, CASE lower(regexp_replace(regexp_replace(acquisition_channel, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) WHEN 'paid search' THEN 'Paid Search' WHEN 'outbound' THEN 'Outbound' WHEN 'referral' THEN 'Referral' WHEN 'content' THEN 'Content' WHEN 'partners' THEN 'Partners' ELSE 'Unknown' END AS channel, sum(cac) AS s
          FROM acquisition_cost GROUP BY 1, 2),
nw AS (SELECT f.month_start, CASE WHEN c.customer_id IS NULL THEN 'Unknown'
                                  ELSE CASE lower(regexp_replace(regexp_replace(c.acquisition_channel, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) WHEN 'paid search' THEN 'Paid Search' WHEN 'outbound' THEN 'Outbound' WHEN 'referral' THEN 'Referral' WHEN 'content' THEN 'Content' WHEN 'partners' THEN 'Partners' ELSE 'Unknown' END END AS channel, count(*) AS n
       FROM fact f LEFT JOIN c USING (customer_id) WHERE f.mrr_movement_type = 'New' GROUP BY 1, 2),
g AS (SELECT months.month_start, chans.channel, CAST(COALESCE(spend.s, 0) AS DECIMAL(22,2)) AS marketing_spend,
             COALESCE(nw.n, 0)::HUGEINT AS new_c
      FROM months CROSS JOIN chans
      LEFT JOIN spend ON spend.month_start = months.month_start AND spend.channel = chans.channel
      LEFT JOIN nw ON nw.month_start = months.month_start AND nw.channel = chans.channel)
SELECT month_start, channel, marketing_spend, new_c::BIGINT AS new_customers,
       CAST(CASE WHEN new_c = 0 THEN NULL
                 ELSE (2 * CAST(marketing_spend * 100 AS HUGEINT) * 100 + 100 * new_c) // (200 * new_c) END
            AS DECIMAL(38,0)) * 0.01 AS cac
FROM g
