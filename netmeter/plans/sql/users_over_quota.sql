-- Users whose hourly bytes are strictly above their quota.
SELECT u.email, CAST(sum(l.bytes) AS BIGINT) AS usage, u.quota,
       time_bucket(INTERVAL '1 hour', l."timestamp") AS "timestamp"
FROM device_lake l JOIN user_metadata u ON l.id = u.id
WHERE l."timestamp" IS NOT NULL
GROUP BY time_bucket(INTERVAL '1 hour', l."timestamp"), l.id, u.email, u.quota
HAVING sum(l.bytes) > u.quota
