-- Compaction keeps exactly the lake's rows.
SELECT * FROM device_lake
