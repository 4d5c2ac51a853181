-- Each antenna's hour with the most bytes (earliest on ties) and its active hours.
WITH h AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.antenna_id, CAST(sum(l.bytes) AS BIGINT) AS value
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL
  GROUP BY 1, 2
), v AS (SELECT * FROM h WHERE antenna_id IS NOT NULL AND value IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY antenna_id ORDER BY value DESC, w ASC) AS rn,
         count(*) OVER (PARTITION BY antenna_id) AS active_hours
  FROM v
)
SELECT antenna_id, w AS "timestamp", value AS bytes, active_hours FROM r WHERE rn = 1
