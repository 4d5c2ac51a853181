-- Every five-minute window of the measured days is written out, silent ones with a load of 0.
WITH joined AS (
  SELECT l.antenna_id, l."timestamp" AS t, l.bytes FROM device_lake l JOIN user_metadata u ON l.id = u.id WHERE l."timestamp" IS NOT NULL
), days AS (
  SELECT DISTINCT date_trunc('month', t)::DATE AS "month", floor(epoch(t) / 86400)::BIGINT AS d FROM joined
), busy AS (
  SELECT antenna_id, floor(epoch(t) / 300)::BIGINT AS w, coalesce(sum(bytes), 0)::BIGINT AS load FROM joined GROUP BY ALL
), every AS (
  SELECT a."month", a.antenna_id, d.d * 288 + k.k AS w
  FROM (SELECT DISTINCT date_trunc('month', t)::DATE AS "month", antenna_id FROM joined) a JOIN days d USING ("month") CROSS JOIN range(288) k(k)
), loads AS (
  SELECT e."month", e.antenna_id, b.w IS NOT NULL AS busy, coalesce(b.load, 0) AS load,
         row_number() OVER (PARTITION BY e."month", e.antenna_id ORDER BY coalesce(b.load, 0)) AS r, count(*) OVER (PARTITION BY e."month", e.antenna_id) AS n
  FROM every e LEFT JOIN busy b ON b.w = e.w AND b.antenna_id IS NOT DISTINCT FROM e.antenna_id
)
SELECT "month", antenna_id, count(*) AS windows, count(*) FILTER (busy) AS busy_windows,
       max(load) FILTER (r = (n * 95 + 99) // 100) AS p95_bytes, max(load) AS max_bytes
FROM loads GROUP BY "month", antenna_id
