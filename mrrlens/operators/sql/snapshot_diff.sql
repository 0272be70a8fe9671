-- Keys inserted, deleted or updated between the delivered and the corrected snapshot.
WITH s AS (SELECT DISTINCT customer_id, month, plan_id, mrr FROM customer_month),
c AS (SELECT DISTINCT * FROM customer_month_changes),
w AS (SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, month
                                     ORDER BY loaded_at DESC, change_id DESC) AS rn
        FROM c) WHERE rn = 1),
n AS (SELECT s.customer_id, s.month, s.plan_id, s.mrr FROM s
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = s.customer_id AND w.month = s.month)
      UNION ALL SELECT customer_id, month, plan_id, mrr FROM w WHERE op = 'upsert')
SELECT COALESCE(s.customer_id, n.customer_id) AS customer_id, COALESCE(s.month, n.month) AS month,
       CASE WHEN s.customer_id IS NULL THEN 'inserted' WHEN n.customer_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       s.plan_id AS old_plan_id, n.plan_id AS new_plan_id, s.mrr AS old_mrr, n.mrr AS new_mrr
FROM s FULL JOIN n ON s.customer_id = n.customer_id AND s.month = n.month
WHERE s.customer_id IS NULL OR n.customer_id IS NULL
   OR s.plan_id IS DISTINCT FROM n.plan_id OR s.mrr IS DISTINCT FROM n.mrr
