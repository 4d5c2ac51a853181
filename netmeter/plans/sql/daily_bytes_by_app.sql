-- Daily bytes, distinct users and joined events per application.
SELECT CAST(timezone('UTC', l."timestamp") AS DATE) AS day, l.app, CAST(sum(l.bytes) AS BIGINT) AS bytes,
       count(DISTINCT l.id) AS users, count(*) AS events
FROM device_lake l JOIN user_metadata u ON l.id = u.id
WHERE l."timestamp" IS NOT NULL
GROUP BY 1, 2
