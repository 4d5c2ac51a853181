-- Hourly bytes per key over joined lake rows; null keys form groups.
SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS "timestamp", antenna_id AS id,
       CAST(sum(l.bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type
FROM device_lake l JOIN user_metadata u ON l.id = u.id
WHERE l."timestamp" IS NOT NULL
GROUP BY time_bucket(INTERVAL '1 hour', l."timestamp"), antenna_id
