-- Every raw channel spelling, its canonical channel and how often each table uses it.
WITH v AS (SELECT acquisition_channel AS raw_value, 1 AS c, 0 AS a FROM customers
           UNION ALL SELECT acquisition_channel, 0, 1 FROM acquisition_cost)
SELECT raw_value, COALESCE(CASE lower(regexp_replace(regexp_replace(raw_value, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) WHEN 'paid search' THEN 'Paid Search' WHEN 'outbound' THEN 'Outbound' WHEN 'referral' THEN 'Referral' WHEN 'content' THEN 'Content' WHEN 'partners' THEN 'Partners' ELSE 'Unknown' END, 'Unknown') AS canonical_channel,
       sum(c)::BIGINT AS customer_rows, sum(a)::BIGINT AS cost_rows
FROM v GROUP BY raw_value
