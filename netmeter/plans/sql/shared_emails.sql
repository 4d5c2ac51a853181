-- E-mail addresses held by two or more distinct user ids.
SELECT email, count(DISTINCT id) AS user_count, list_sort(list(DISTINCT id)) AS ids
FROM user_metadata WHERE id IS NOT NULL AND email IS NOT NULL
GROUP BY email HAVING count(DISTINCT id) >= 2
