-- Five-minute bytes per antenna, user id and app over all joined lake rows.
WITH j AS (
  SELECT time_bucket(INTERVAL '5 minutes', l."timestamp") AS w, l.id, l.antenna_id, l.app, l.bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL
)
SELECT w AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type FROM j GROUP BY w, antenna_id
UNION ALL
SELECT w, id, CAST(sum(bytes) AS BIGINT), 'user_bytes_total' FROM j GROUP BY w, id
UNION ALL
SELECT w, app, CAST(sum(bytes) AS BIGINT), 'app_bytes_total' FROM j GROUP BY w, app
