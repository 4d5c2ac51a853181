WITH seen AS (
  SELECT DISTINCT id, "timestamp" AS t, antenna_id FROM device_lake WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND antenna_id IS NOT NULL
), moves AS (
  SELECT id, t, antenna_id, lag(t) OVER w AS t0, lag(antenna_id) OVER w AS a0 FROM seen WINDOW w AS (PARTITION BY id ORDER BY t, antenna_id)
)
SELECT a0 AS from_antenna, antenna_id AS to_antenna, count(*) AS handovers, count(DISTINCT id) AS users
FROM moves WHERE a0 <> antenna_id AND epoch_us(t) - epoch_us(t0) <= 1800000000 GROUP BY 1, 2
