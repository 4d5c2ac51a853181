-- Archive after writing hours 10 and 11 of 2026-09-03 (10 twice): each hour once.
SELECT * FROM device_lake WHERE year = 2026 AND month = 9 AND day = 3 AND hour IN (10, 11)
