-- Snapshot with late corrections applied: per key the latest loaded_at wins, then the larger change_id.
WITH s AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
c AS (SELECT DISTINCT * FROM customer_month_changes),
w AS (SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, month
                                     ORDER BY loaded_at DESC, change_id DESC) AS rn
        FROM c) WHERE rn = 1)
SELECT s.customer_id, s.month, s.plan_id, s.mrr FROM s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = s.customer_id AND w.month = s.month)
UNION ALL
SELECT customer_id, month, plan_id, mrr FROM w WHERE op = 'upsert'
