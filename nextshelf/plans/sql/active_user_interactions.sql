SELECT *, count(*) OVER (PARTITION BY user_id) AS user_rows
FROM interactions
WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND user_id IS NOT NULL
QUALIFY user_rows > 10
