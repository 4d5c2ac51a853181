-- Three apps with the most bytes per antenna and hour; ties by app name.
WITH s AS (
  SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS w, l.antenna_id, l.app, CAST(sum(l.bytes) AS BIGINT) AS bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL AND l.antenna_id IS NOT NULL AND l.app IS NOT NULL AND l.bytes IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY w, antenna_id ORDER BY bytes DESC, app ASC) AS INTEGER) AS rank FROM s
)
SELECT w AS "timestamp", antenna_id, rank, app, bytes FROM r WHERE rank <= 3
