WITH held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
)
SELECT
    split, user_id, book_id, rating,
    list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS prediction,
    (prediction - rating) ^ 2 AS squared_error
FROM held_out JOIN user_factors u USING (user_id) JOIN book_factors b USING (book_id)
