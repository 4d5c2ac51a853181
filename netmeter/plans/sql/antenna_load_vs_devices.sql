-- Hourly antenna bytes against the mean valid device count reported that hour.
WITH b AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.antenna_id, CAST(sum(l.bytes) AS BIGINT) AS bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL AND l.antenna_id IS NOT NULL GROUP BY 1, 2
), d AS (
  SELECT time_bucket(INTERVAL '1 hour', "timestamp") AS w, id AS antenna_id, avg(value) AS avg_devices
  FROM antenna_metrics
  WHERE metric = 'devices_count' AND value IS NOT NULL AND value >= 0 AND id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY 1, 2
)
SELECT b.w AS "timestamp", b.antenna_id, b.bytes, d.avg_devices,
       CASE WHEN d.avg_devices = 0 OR b.bytes IS NULL THEN NULL ELSE b.bytes / d.avg_devices END AS bytes_per_device
FROM b JOIN d ON b.w = d.w AND b.antenna_id = d.antenna_id
