WITH memberships AS (
    SELECT DISTINCT book_id, genre FROM book_genres WHERE book_id IS NOT NULL AND genre IS NOT NULL
)
SELECT
    genre,
    count(*) AS shelved_rows,
    count(*) FILTER (is_read = 1) AS read_rows,
    count(*) FILTER (is_read = 1 AND rating > 0) AS rated_rows,
    count(*) FILTER (is_read = 1 AND is_reviewed = 1 AND rating > 0) AS kept_rows,
    kept_rows / shelved_rows AS kept_share,
    avg(rating) FILTER (is_read = 1 AND is_reviewed = 1 AND rating > 0) AS mean_rating
FROM interactions JOIN memberships USING (book_id)
GROUP BY genre
