-- Every version of each user record with the time it held.
WITH r AS (
  SELECT * FROM user_feed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, sent_at
                             ORDER BY quota DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST) = 1
), n AS (
  SELECT *, row_number() OVER w AS place, lag(name) OVER w AS name0, lag(email) OVER w AS email0, lag(quota) OVER w AS quota0
  FROM r WINDOW w AS (PARTITION BY id ORDER BY sent_at)
), u AS (
  SELECT id, name, email, quota FROM user_metadata
), v AS (
  SELECT id, name, email, quota, sent_at AS valid_from FROM n
  WHERE CASE WHEN place > 1
             THEN name IS DISTINCT FROM name0 OR email IS DISTINCT FROM email0 OR quota IS DISTINCT FROM quota0
             ELSE id NOT IN (SELECT id FROM u WHERE id IS NOT NULL)
                  OR EXISTS (SELECT 1 FROM u WHERE u.id = n.id AND (u.name IS DISTINCT FROM n.name
                             OR u.email IS DISTINCT FROM n.email OR u.quota IS DISTINCT FROM n.quota)) END
), f AS (
  SELECT id, min(valid_from) AS valid_to FROM v GROUP BY id
)
SELECT id, name, email, quota, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM v
UNION ALL
SELECT u.id, u.name, u.email, u.quota, NULL AS valid_from, f.valid_to FROM u LEFT JOIN f ON u.id = f.id
