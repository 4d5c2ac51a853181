-- Daily statement per (id, e-mail): bytes, active hours, hours over quota.
WITH g AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.id, u.email, u.quota, sum(l.bytes) AS usage
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL
  GROUP BY 1, 2, 3, 4
), h AS (
  SELECT w, id, email, sum(usage) AS bytes, max(CASE WHEN usage > quota THEN 1 ELSE 0 END) AS over
  FROM g GROUP BY w, id, email
)
SELECT CAST(timezone('UTC', w) AS DATE) AS day, id, email, CAST(sum(bytes) AS BIGINT) AS bytes,
       count(*) AS active_hours, CAST(sum(over) AS BIGINT) AS over_quota_hours
FROM h GROUP BY 1, 2, 3
