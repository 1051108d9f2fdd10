WITH held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
scored AS (
    SELECT
        split,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) - rating AS miss,
        (SELECT count(book_id) FROM train_ratings t WHERE t.user_id = h.user_id) AS user_rows,
        (SELECT count(book_id) FROM train_ratings t WHERE t.book_id = h.book_id) AS book_rows
    FROM held_out h JOIN user_factors u USING (user_id) JOIN book_factors b USING (book_id)
),
banded (split, user_band, book_band, miss) AS (
    SELECT
        split,
        CASE WHEN user_rows <= 10 THEN 'low' WHEN user_rows <= 100 THEN 'medium' ELSE 'high' END,
        CASE WHEN book_rows <= 10 THEN 'low' WHEN book_rows <= 100 THEN 'medium' ELSE 'high' END,
        miss
    FROM scored
    UNION ALL
    SELECT split, 'all', 'all', miss FROM scored
)
SELECT
    split, user_band, book_band,
    count(*) AS scored_rows,
    sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae,
    avg(miss) AS mean_error
FROM banded
GROUP BY ALL
