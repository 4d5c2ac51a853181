-- Hours over quota per UTC day and e-mail, with the worst usage and ratio.
WITH o AS (
  SELECT u.email, sum(l.bytes) AS usage, u.quota, time_bucket(INTERVAL '1 hour', l."timestamp") AS w
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL
  GROUP BY 4, l.id, u.email, u.quota
  HAVING sum(l.bytes) > u.quota
)
SELECT CAST(timezone('UTC', w) AS DATE) AS day, email, count(*) AS breaches, CAST(max(usage) AS BIGINT) AS worst_usage,
       max(CASE WHEN quota = 0 THEN NULL ELSE CAST(usage AS DOUBLE) / quota END) AS worst_ratio
FROM o GROUP BY 1, 2
