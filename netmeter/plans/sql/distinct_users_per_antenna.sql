-- Distinct known users and joined events per antenna and hour.
SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS "timestamp", l.antenna_id,
       count(DISTINCT l.id) AS users, count(*) AS events
FROM device_lake l JOIN user_metadata u ON l.id = u.id
WHERE l."timestamp" IS NOT NULL
GROUP BY 1, 2
