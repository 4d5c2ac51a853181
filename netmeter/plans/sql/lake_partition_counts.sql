-- Rows per stored partition, rows without time, and rows filed under another hour.
SELECT year, month, day, hour, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT (
           year(timezone('UTC', "timestamp")) IS NOT DISTINCT FROM year AND
           month(timezone('UTC', "timestamp")) IS NOT DISTINCT FROM month AND
           day(timezone('UTC', "timestamp")) IS NOT DISTINCT FROM day AND
           hour(timezone('UTC', "timestamp")) IS NOT DISTINCT FROM hour)) AS misfiled
FROM device_lake GROUP BY year, month, day, hour
