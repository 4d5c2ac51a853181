-- Each app's share of its antenna's hourly bytes.
WITH s AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.antenna_id, l.app, CAST(sum(l.bytes) AS BIGINT) AS bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL AND l.bytes IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT w AS "timestamp", antenna_id, app, bytes,
       CASE WHEN sum(bytes) OVER (PARTITION BY w, antenna_id) = 0 THEN NULL
            ELSE bytes / CAST(sum(bytes) OVER (PARTITION BY w, antenna_id) AS DOUBLE) END AS share
FROM s
