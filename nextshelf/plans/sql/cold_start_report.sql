WITH held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
flagged AS (
    SELECT
        *,
        user_id IN (SELECT user_id FROM train_ratings WHERE book_id IS NOT NULL) AS known_user,
        book_id IN (SELECT book_id FROM train_ratings WHERE book_id IS NOT NULL) AS known_book
    FROM held_out
)
SELECT
    split,
    CASE
        WHEN book_id IS NULL THEN 'null_book'
        WHEN known_user AND known_book THEN 'known'
        WHEN known_book THEN 'new_user'
        WHEN known_user THEN 'new_book'
        ELSE 'new_both'
    END AS status,
    count(*) AS row_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT book_id) AS book_count,
    avg(rating) AS mean_rating,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS row_share
FROM flagged
GROUP BY split, status
