-- Every hour of the period is written out for every antenna.
WITH found AS (
  SELECT antenna_id, floor(epoch("timestamp") / 3600)::BIGINT AS h, count(DISTINCT id) AS users FROM device_lake
  WHERE antenna_id IS NOT NULL AND "timestamp" >= TIMESTAMP '2026-09-01' AND "timestamp" < TIMESTAMP '2026-09-15' GROUP BY ALL
), hours AS (
  SELECT a.antenna_id, k.h, f.users FROM (SELECT DISTINCT antenna_id FROM found) a
  CROSS JOIN range(epoch(TIMESTAMP '2026-09-01')::BIGINT // 3600, epoch(TIMESTAMP '2026-09-15')::BIGINT // 3600) k(h) LEFT JOIN found f ON f.antenna_id = a.antenna_id AND f.h = k.h
), levels AS (
  SELECT *, median(coalesce(users, 0)) OVER (PARTITION BY antenna_id, h % 24) AS level, sum((users IS NOT NULL)::INT) OVER (PARTITION BY antenna_id ORDER BY h) AS run FROM hours
)
SELECT antenna_id, make_timestamp(min(h) * 3600000000) AS started_at, make_timestamp((max(h) + 1) * 3600000000) AS ended_at, sum(level)::DOUBLE AS expected_users
FROM levels WHERE users IS NULL GROUP BY antenna_id, run HAVING sum(level) >= 4
