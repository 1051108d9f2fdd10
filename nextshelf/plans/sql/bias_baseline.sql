WITH RECURSIVE held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
train AS (
    SELECT *, rating - avg(rating) OVER () AS centred FROM train_ratings WHERE book_id IS NOT NULL
),
-- Even steps hold the offsets of users, odd steps those of books.
steps (step, id, shift) AS (
    SELECT DISTINCT 0, user_id, 0::DOUBLE FROM train
    UNION ALL
    SELECT step + 1, target, sum(centred - shift) / (count(*) + 10)
    FROM steps
    JOIN (
        SELECT 0 AS parity, user_id AS source, book_id AS target, centred FROM train
        UNION ALL
        SELECT 1, book_id, user_id, centred FROM train
    ) ON parity = step % 2 AND source = id
    WHERE step < 30
    GROUP BY step, target
)
SELECT
    split, user_id, book_id, rating,
    (SELECT avg(rating) FROM train) + coalesce(u.shift, 0) + coalesce(b.shift, 0) AS prediction
FROM held_out
LEFT JOIN steps u ON u.step = 30 AND u.id = user_id
LEFT JOIN steps b ON b.step = 29 AND b.id = book_id
WHERE book_id IS NOT NULL
