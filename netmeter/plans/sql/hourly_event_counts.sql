-- Raw lake rows per hour, before any join.
SELECT time_bucket(INTERVAL '1 hour', "timestamp") AS "timestamp", count(*) AS events,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT antenna_id) AS distinct_antennas
FROM device_lake WHERE "timestamp" IS NOT NULL
GROUP BY 1
