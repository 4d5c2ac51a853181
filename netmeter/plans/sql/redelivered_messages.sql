-- Payloads delivered more than once under the same key.
SELECT key, value, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM device_messages WHERE value IS NOT NULL GROUP BY key, value HAVING count(*) >= 2
