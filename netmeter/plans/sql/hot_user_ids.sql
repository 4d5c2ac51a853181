-- Twenty ids with the most lake rows; ties by id, the null id last.
WITH c AS (SELECT id, count(*) AS rows, CAST(sum(bytes) AS BIGINT) AS bytes FROM device_lake GROUP BY id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY rows DESC, id ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT rank, id, rows, rows / CAST((SELECT count(*) FROM device_lake) AS DOUBLE) AS share, bytes FROM r WHERE rank <= 20
