-- The dimension after loading the latest feed record of every new id.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_at DESC) AS rn FROM user_feed
  WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM user_metadata WHERE id IS NOT NULL)
)
SELECT id, name, email, quota FROM user_metadata
UNION ALL
SELECT id, name, email, quota FROM f WHERE rn = 1
