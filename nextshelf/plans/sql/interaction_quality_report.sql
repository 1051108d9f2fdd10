WITH versions AS (
    SELECT DISTINCT * FROM interactions
),
conflicts AS (
    SELECT user_id, book_id FROM versions GROUP BY ALL HAVING count(*) > 1
),
checks (check_name, row_count) AS (
    SELECT 'all_rows', count(*) FROM interactions
    UNION ALL SELECT 'null_user', count(*) FROM interactions WHERE user_id IS NULL
    UNION ALL SELECT 'null_book', count(*) FROM interactions WHERE book_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM interactions WHERE rating IS NULL
    UNION ALL SELECT 'null_flag', count(*) FROM interactions
        WHERE is_read IS NULL OR is_reviewed IS NULL
    UNION ALL SELECT 'bad_flag', count(*) FROM interactions
        WHERE is_read NOT IN (0, 1) OR is_reviewed NOT IN (0, 1)
    UNION ALL SELECT 'bad_rating', count(*) FROM interactions WHERE rating < 0 OR rating > 5
    UNION ALL SELECT 'rated_unread', count(*) FROM interactions WHERE rating > 0 AND is_read = 0
    UNION ALL SELECT 'reviewed_unread', count(*) FROM interactions
        WHERE is_reviewed = 1 AND is_read = 0
    UNION ALL SELECT 'extra_copies', count(*) - (SELECT count(*) FROM versions) FROM interactions
    UNION ALL SELECT 'conflicting_pair', count(*)
        FROM interactions JOIN conflicts USING (user_id, book_id)
)
SELECT *, row_count / nullif((SELECT count(*) FROM interactions), 0) AS row_share FROM checks
