WITH ratings AS (
    SELECT 'train' AS split, * FROM train_ratings
    UNION ALL
    SELECT 'val', * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
mentions AS (
    SELECT
        split,
        unnest(['user', 'book', 'rating']) AS kind,
        unnest([user_id, book_id, rating]) AS original_value
    FROM ratings
    WHERE book_id IS NOT NULL
),
counted AS (
    SELECT kind, original_value, count(*) FILTER (split = 'train') AS train_rows
    FROM mentions
    GROUP BY ALL
)
SELECT
    kind,
    original_value,
    row_number() OVER (PARTITION BY kind ORDER BY train_rows = 0, original_value) - 1 AS code,
    train_rows
FROM counted
