-- Ending MRR and paying customers per month before and after corrections.
WITH s AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
c AS (SELECT DISTINCT * FROM customer_month_changes),
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, month
                                                  ORDER BY loaded_at DESC, change_id DESC) AS rn FROM c) WHERE rn = 1),
n AS (SELECT s.customer_id, s.month, s.mrr FROM s
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = s.customer_id AND w.month = s.month)
      UNION ALL SELECT customer_id, month, mrr FROM w WHERE op = 'upsert'),
b AS (SELECT month, sum(mrr) AS e, count(*) FILTER (WHERE mrr > 0) AS a FROM s GROUP BY month),
af AS (SELECT month, sum(mrr) AS e, count(*) FILTER (WHERE mrr > 0) AS a FROM n GROUP BY month)
SELECT COALESCE(b.month, af.month) AS month_start, COALESCE(b.e, 0)::BIGINT AS ending_mrr_before,
       COALESCE(af.e, 0)::BIGINT AS ending_mrr_after, (COALESCE(af.e, 0) - COALESCE(b.e, 0))::BIGINT AS mrr_change,
       COALESCE(b.a, 0)::BIGINT AS active_before, COALESCE(af.a, 0)::BIGINT AS active_after
FROM b FULL JOIN af ON b.month = af.month
