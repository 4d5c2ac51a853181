-- Ten users with the most bytes per UTC day; ties by id.
WITH d AS (
  SELECT CAST(timezone('UTC', l."timestamp") AS DATE) AS day, l.id, CAST(sum(l.bytes) AS BIGINT) AS bytes
  FROM device_lake l JOIN user_metadata u ON l.id = u.id
  WHERE l."timestamp" IS NOT NULL AND l.bytes IS NOT NULL
  GROUP BY 1, 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY bytes DESC, id ASC) AS INTEGER) AS rank FROM d)
SELECT day, rank, id, bytes FROM r WHERE rank <= 10
