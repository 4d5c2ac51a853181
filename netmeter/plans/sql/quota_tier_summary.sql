-- Per quota value: user-hours, hours over quota and mean utilisation.
WITH g AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.id, u.email, u.quota, sum(l.bytes) AS usage
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL AND u.quota IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT quota, count(*) AS user_hours, count(*) FILTER (WHERE usage > quota) AS over_hours,
       avg(CASE WHEN quota > 0 THEN CAST(usage AS DOUBLE) / quota END) AS mean_utilisation
FROM g WHERE usage IS NOT NULL GROUP BY quota
