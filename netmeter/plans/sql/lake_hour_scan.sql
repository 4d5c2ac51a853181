-- Lake rows of 2026-09-05 hour 18 UTC (the hour of 2026-09-05T20:00:00+02:00).
SELECT * FROM device_lake WHERE year = 2026 AND month = 9 AND day = 5 AND hour = 18
