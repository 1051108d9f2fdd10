WITH books AS (
    SELECT book_id, count(DISTINCT user_id) AS popularity
    FROM interactions
    WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND book_id IS NOT NULL
    GROUP BY book_id
    HAVING popularity > 0
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY popularity DESC, book_id) AS standing FROM books
),
cold AS (
    SELECT user_id, count(*) AS shelf_rows
    FROM interactions ANTI JOIN user_factors USING (user_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY standing))::INTEGER AS place,
    book_id,
    popularity
FROM cold
JOIN ranked ON standing <= shelf_rows + 10
ANTI JOIN interactions USING (user_id, book_id)
QUALIFY place <= 10
