-- Chance of each user to exceed the quota in the hour after the last one in which several users had traffic, from two weeks of history.
WITH hourly AS (
  SELECT h, id, bool_or(coalesce("usage" > quota, false)) AS "over"
  FROM (
    SELECT CAST(floor(epoch(l."timestamp") / 3600) AS BIGINT) AS h, l.id, u.email, u.quota, sum(l.bytes) AS "usage"
    FROM device_lake l JOIN user_metadata u ON l.id = u.id WHERE l."timestamp" IS NOT NULL GROUP BY ALL
  ) GROUP BY h, id
), span AS (
  SELECT max(h) + 1 AS coming, max(h) + 1 - greatest(min(h), max(h) + 1 - 14 * 24) AS hours
  FROM (SELECT h FROM hourly GROUP BY h HAVING min(id) < max(id))
), breaches AS (
  SELECT h, id FROM hourly, span WHERE "over" AND h >= coming - hours AND h < coming
), busy AS (
  SELECT count(*) / any_value(hours) AS average, count(*) FILTER ((coming - h) % 24 = 0) AS same_hour FROM breaches, span
), history AS (
  SELECT u.id, u.email, u.quota, count(b.h) AS hours_over, max(b.h) AS "last"
  FROM (SELECT DISTINCT id, email, quota FROM user_metadata WHERE id IS NOT NULL AND quota IS NOT NULL) u LEFT JOIN breaches b ON b.id = u.id
  GROUP BY u.id, u.email, u.quota
), forecast AS (
  SELECT make_timestamp(coming * 3600 * 1000000) AS "timestamp", id, email, quota, hours_over,
         least(1.0, hours_over / greatest(hours, 24) * coalesce((same_hour + average) / (hours // 24 + 1) / nullif(average, 0), 1.0)
           * CASE WHEN "last" = coming - 1 THEN 2 ELSE 1 END) AS chance
  FROM history, span, busy
)
SELECT *, chance >= 0.1 AS predicted_over FROM forecast
