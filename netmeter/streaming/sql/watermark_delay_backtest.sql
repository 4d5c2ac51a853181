-- Joined events and bytes dropped by the speed layer under watermark delays of 1, 2, 5, 10 and 30 minutes.
WITH d AS (
  WITH m AS (
  SELECT topic, "partition", "offset", key, value, "timestamp" AS broker_time, decode(value) AS txt FROM device_messages
), o AS (
  SELECT topic, "partition", "offset", key, value, broker_time,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM m
)
SELECT topic, "partition", "offset", key, value, broker_time,
       CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                 THEN make_timestamptz(CAST(json_extract(j, '$.timestamp') AS BIGINT) * 1000000)
            WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(j, '$.timestamp'), 'T.*([Zz]|[+-][0-9]{2}:?[0-9]{2})$')
                 THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS "timestamp",
       CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id')
            WHEN json_type(j, '$.id') NOT IN ('NULL') THEN CAST(json_extract(j, '$.id') AS VARCHAR) END AS id,
       CASE WHEN json_type(j, '$.antenna_id') = 'VARCHAR' THEN json_extract_string(j, '$.antenna_id')
            WHEN json_type(j, '$.antenna_id') NOT IN ('NULL') THEN CAST(json_extract(j, '$.antenna_id') AS VARCHAR) END AS antenna_id,
       CASE WHEN json_type(j, '$.bytes') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.bytes') AS BIGINT) END AS bytes,
       CASE WHEN json_type(j, '$.app') = 'VARCHAR' THEN json_extract_string(j, '$.app')
            WHEN json_type(j, '$.app') NOT IN ('NULL') THEN CAST(json_extract(j, '$.app') AS VARCHAR) END AS app
FROM o
), j AS (
  SELECT d.*, time_bucket(INTERVAL '1 minute', d.broker_time) AS batch
  FROM d JOIN user_metadata u ON d.id = u.id
), b AS (
  SELECT batch, max("timestamp") AS latest FROM j WHERE "timestamp" IS NOT NULL GROUP BY batch
), p AS (
  SELECT batch, max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM b
), r AS (
  SELECT j.bytes, time_bucket(INTERVAL '5 minutes', j."timestamp") + INTERVAL '5 minutes' AS win_end, p.before
  FROM j JOIN p USING (batch) WHERE j."timestamp" IS NOT NULL
), dl AS (SELECT * FROM (VALUES (1), (2), (5), (10), (30)) t(delay_minutes))
SELECT dl.delay_minutes, (SELECT count(*) FROM r) AS joined_events,
       count(r.win_end) AS dropped_events,
       count(r.win_end) / CAST((SELECT count(*) FROM r) AS DOUBLE) AS dropped_share,
       CAST(coalesce(sum(r.bytes), 0) AS BIGINT) AS dropped_bytes
FROM dl LEFT JOIN r ON r.win_end <= r.before - dl.delay_minutes * INTERVAL '1 minute'
GROUP BY dl.delay_minutes
