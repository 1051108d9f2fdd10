WITH held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
)
SELECT
    split,
    user_id,
    list(DISTINCT book_id ORDER BY book_id) AS book_ids,
    count(DISTINCT book_id) AS book_count,
    count(*) AS row_count
FROM held_out
WHERE book_id IS NOT NULL
GROUP BY split, user_id
