-- bytes_hourly rows of every hour of the lake.
WITH j AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.id, u.email, l.antenna_id, l.app, l.bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL
)
SELECT w AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type FROM j GROUP BY w, antenna_id
UNION ALL SELECT w, email, CAST(sum(bytes) AS BIGINT), 'email_total_bytes' FROM j GROUP BY w, id, email
UNION ALL SELECT w, app, CAST(sum(bytes) AS BIGINT), 'app_bytes_total' FROM j GROUP BY w, app
