-- Latest feed record per id classified against the dimension.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_at DESC) AS rn FROM user_feed WHERE id IS NOT NULL
), l AS (SELECT id, name, email, quota, sent_at FROM f WHERE rn = 1)
SELECT l.id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM user_metadata m WHERE m.id = l.id) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM user_metadata m WHERE m.id = l.id AND m.name IS NOT DISTINCT FROM l.name
                         AND m.email IS NOT DISTINCT FROM l.email AND m.quota IS NOT DISTINCT FROM l.quota) THEN 'unchanged'
            ELSE 'changed' END AS status,
       l.sent_at, l.name, l.email, l.quota
FROM l
