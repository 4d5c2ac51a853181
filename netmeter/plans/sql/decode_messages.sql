-- Each message's position and its payload decoded into the five event fields.
WITH m AS (
  SELECT topic, "partition", "offset", decode(value) AS txt FROM device_messages
), o AS (
  SELECT topic, "partition", "offset",
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM m
)
SELECT topic, "partition", "offset",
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
