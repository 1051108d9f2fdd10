WITH ratings AS (
    SELECT 'train' AS split, * FROM train_ratings
    UNION ALL
    SELECT 'val', * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
train AS (
    SELECT * FROM train_ratings WHERE book_id IS NOT NULL
),
users AS (
    SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM train
),
books AS (
    SELECT DISTINCT book_id, dense_rank() OVER (ORDER BY book_id) - 1 AS book_idx FROM train
),
stars AS (
    SELECT DISTINCT rating, dense_rank() OVER (ORDER BY rating) - 1 AS rating_idx FROM train
)
SELECT
    split,
    user_idx,
    book_idx,
    sum(rating_idx)::BIGINT AS cell_value,
    (SELECT count(*) FROM users) AS n_users,
    (SELECT count(*) FROM books) AS n_books
FROM ratings JOIN users USING (user_id) JOIN books USING (book_id) JOIN stars USING (rating)
GROUP BY split, user_idx, book_idx
