-- Users are counted at every moment at which one arrives, and at every midnight.
WITH seen AS (
  SELECT DISTINCT id, antenna_id, epoch_us("timestamp") AS t FROM device_lake
  WHERE "timestamp" IS NOT NULL AND antenna_id IS NOT NULL AND id IN (SELECT id FROM user_metadata)
), marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY id, antenna_id ORDER BY t) > 1800000000, true)::INT AS begins FROM seen
), stays AS (
  SELECT id, antenna_id, min(t) AS a, max(t) AS b
  FROM (SELECT *, sum(begins) OVER (PARTITION BY id, antenna_id ORDER BY t) AS stay FROM marked) GROUP BY id, antenna_id, stay
), moments AS (
  SELECT antenna_id, a AS t FROM stays
  UNION SELECT antenna_id, unnest(range((a // 86400000000 + 1) * 86400000000, b + 1, 86400000000)) FROM stays
), counted AS (
  SELECT m.antenna_id, m.t, count(*) AS n FROM moments m JOIN stays s ON s.antenna_id = m.antenna_id AND s.a <= m.t AND s.b >= m.t GROUP BY ALL
)
SELECT make_timestamp(t)::DATE AS "day", antenna_id, max(n) AS peak_users, make_timestamp(arg_min(t, (-n, t))) AS peak_at
FROM counted GROUP BY 1, 2
