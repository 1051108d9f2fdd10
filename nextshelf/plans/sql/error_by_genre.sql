WITH held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
memberships AS (
    SELECT DISTINCT book_id, genre FROM book_genres WHERE book_id IS NOT NULL AND genre IS NOT NULL
),
scored AS (
    SELECT
        split, book_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) - rating AS miss
    FROM held_out
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN book_factors b USING (book_id)
)
SELECT
    split, genre,
    count(*) AS row_count,
    count(miss) AS scored_rows,
    sqrt(avg(miss * miss)) AS rmse,
    avg(miss) AS mean_error
FROM scored JOIN memberships USING (book_id)
GROUP BY ALL
