-- Lake traffic per hour of null or unknown user ids.
SELECT time_bucket(INTERVAL '1 hour', l."timestamp") AS "timestamp", count(*) AS events,
       CAST(sum(l.bytes) AS BIGINT) AS bytes, count(DISTINCT l.id) AS distinct_ids,
       count(*) FILTER (WHERE l.id IS NULL) AS null_ids
FROM device_lake l
WHERE l."timestamp" IS NOT NULL AND (l.id IS NULL OR l.id NOT IN (SELECT id FROM user_metadata WHERE id IS NOT NULL))
GROUP BY 1
