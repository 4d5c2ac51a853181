-- Every lake row paired with every user row of its id (inner join, bag semantics).
SELECT l."timestamp", l.id, l.antenna_id, l.bytes, l.app, l.year, l.month, l.day, l.hour, u.name, u.email, u.quota
FROM device_lake l JOIN user_metadata u ON l.id = u.id
