-- Hourly antenna totals against the sum of their five-minute totals.
WITH j AS (
  SELECT l."timestamp" AS ts, l.antenna_id, l.bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id WHERE l."timestamp" IS NOT NULL
), h AS (
  SELECT time_bucket(INTERVAL '1 hour', ts) AS w, antenna_id, sum(bytes) AS v FROM j GROUP BY 1, 2
), f AS (
  SELECT time_bucket(INTERVAL '5 minutes', ts) AS w5, antenna_id, sum(bytes) AS v FROM j GROUP BY 1, 2
), r AS (
  SELECT time_bucket(INTERVAL '1 hour', w5) AS w, antenna_id, sum(v) AS v FROM f GROUP BY 1, 2
)
SELECT h.w AS "timestamp", h.antenna_id AS id, CAST(h.v AS BIGINT) AS hourly_value, CAST(r.v AS BIGINT) AS five_minute_value,
       coalesce(h.v = r.v OR (h.v IS NULL AND r.v IS NULL), false) AS equal
FROM h LEFT JOIN r ON h.w = r.w AND h.antenna_id IS NOT DISTINCT FROM r.antenna_id
