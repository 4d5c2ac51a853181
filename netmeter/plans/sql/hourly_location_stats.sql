-- Device-count statistics per reported location and hour.
SELECT location, time_bucket(INTERVAL '1 hour', "timestamp") AS date, avg(value) AS avg_devices_count,
       max(value) AS max_devices_count, min(value) AS min_devices_count
FROM antenna_metrics WHERE metric = 'devices_count' AND "timestamp" IS NOT NULL GROUP BY 1, 2
