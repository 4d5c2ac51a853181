-- Per hour, the antenna, e-mail and app totals over joined rows, and whether they agree.
WITH j AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.id, u.email, l.antenna_id, l.app, l.bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id WHERE l."timestamp" IS NOT NULL
), m AS (
  SELECT w, 'a' AS t, sum(bytes) AS v FROM j GROUP BY w, antenna_id
  UNION ALL SELECT w, 'e', sum(bytes) FROM j GROUP BY w, id, email
  UNION ALL SELECT w, 'p', sum(bytes) FROM j GROUP BY w, app
), t AS (
  SELECT w, CAST(sum(v) FILTER (WHERE t = 'a') AS BIGINT) AS antenna_total,
         CAST(sum(v) FILTER (WHERE t = 'e') AS BIGINT) AS email_total,
         CAST(sum(v) FILTER (WHERE t = 'p') AS BIGINT) AS app_total
  FROM m GROUP BY w
)
SELECT w AS "timestamp", antenna_total, email_total, app_total,
       coalesce(antenna_total IS NOT NULL AND email_total IS NOT NULL AND app_total IS NOT NULL
                AND antenna_total = email_total AND email_total = app_total, false) AS balanced
FROM t
