-- Count, readings, mean, max and min per antenna, metric and hour of telemetry.
SELECT id, metric, time_bucket(INTERVAL '1 hour', "timestamp") AS "timestamp", count(*) AS reports,
       count(value) AS readings, avg(value) AS mean_value, max(value) AS max_value, min(value) AS min_value
FROM antenna_metrics WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
