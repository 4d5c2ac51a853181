-- Spread of the feed over broker partitions and keys.
WITH k AS (
  SELECT topic, "partition", key, count(*) AS n FROM device_messages GROUP BY 1, 2, 3
), p AS (
  SELECT topic, "partition", count(*) AS messages, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes,
         count(DISTINCT key) AS distinct_keys, count(*) FILTER (WHERE key IS NULL) AS null_keys,
         min("timestamp") AS first_seen, max("timestamp") AS last_seen
  FROM device_messages GROUP BY 1, 2
)
SELECT p.topic, p."partition", p.messages, p.payload_bytes, p.distinct_keys, p.null_keys,
       coalesce((SELECT max(n) FROM k WHERE k.topic = p.topic AND k."partition" = p."partition" AND k.key IS NOT NULL)
                / CAST(p.messages AS DOUBLE), 0.0) AS top_key_share,
       p.first_seen, p.last_seen
FROM p
