-- User ids listed more than once in the dimension.
SELECT id, count(*) AS row_count, count(DISTINCT (name, email, quota)) AS variant_count,
       coalesce(list_sort(list(DISTINCT quota) FILTER (WHERE quota IS NOT NULL)), []) AS quotas
FROM user_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
