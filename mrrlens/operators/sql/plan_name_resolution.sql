-- Normalised plan names and every plan id they resolve to.
SELECT lower(regexp_replace(regexp_replace(plan_name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')) AS name_key,
       list_sort(list_distinct(list(plan_id))) AS plan_ids, count(DISTINCT plan_id) > 1 AS is_ambiguous
FROM plans GROUP BY 1
