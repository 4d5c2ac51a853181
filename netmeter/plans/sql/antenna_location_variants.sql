-- Antennas whose telemetry carries more than one location string.
SELECT id, list_sort(list(DISTINCT location)) AS locations, count(*) AS reports
FROM antenna_metrics WHERE id IS NOT NULL AND location IS NOT NULL
GROUP BY id HAVING count(DISTINCT location) >= 2
