-- App names equal after trimming and lower-casing, with their raw spellings.
SELECT lower(regexp_replace(app, '^\s+|\s+$', '', 'g')) AS normalized, list_sort(list(DISTINCT app)) AS variants,
       count(*) AS rows
FROM device_lake WHERE app IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT app) >= 2
