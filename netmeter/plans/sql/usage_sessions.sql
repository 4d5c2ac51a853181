-- One row per user session: events no more than 30 minutes apart.
WITH e AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS pause
  FROM device_lake WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), s AS (
  SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL '30 minutes')
            OVER (PARTITION BY id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session
  FROM e
)
SELECT id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS events,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT antenna_id) AS antennas, count(DISTINCT app) AS apps
FROM s GROUP BY id, session
