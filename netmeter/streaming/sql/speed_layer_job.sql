-- The speed layer's metrics table: closed five-minute antenna, user and app totals.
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
), w AS (
  SELECT batch, coalesce(greatest(max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                  - INTERVAL '1 minute', TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                         TIMESTAMPTZ '1970-01-01 00:00:00+00') AS wm
  FROM b
), f AS (
  SELECT greatest(max(latest) - INTERVAL '1 minute', TIMESTAMPTZ '1970-01-01 00:00:00+00') AS fin FROM b
), c AS (
  SELECT j.* FROM j JOIN w USING (batch)
  WHERE j."timestamp" IS NOT NULL AND time_bucket(INTERVAL '5 minutes', j."timestamp") + INTERVAL '5 minutes' > w.wm
), k AS (
  SELECT c.*, time_bucket(INTERVAL '5 minutes', c."timestamp") AS win FROM c
  WHERE time_bucket(INTERVAL '5 minutes', c."timestamp") + INTERVAL '5 minutes' <= (SELECT fin FROM f)
)
SELECT win AS "timestamp", antenna_id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'antenna_bytes_total' AS type FROM k GROUP BY win, antenna_id
UNION ALL SELECT win AS "timestamp", id AS id, CAST(sum(bytes) AS BIGINT) AS value, 'user_bytes_total' AS type FROM k GROUP BY win, id
UNION ALL SELECT win AS "timestamp", app AS id, CAST(sum(bytes) AS BIGINT) AS value, 'app_bytes_total' AS type FROM k GROUP BY win, app
