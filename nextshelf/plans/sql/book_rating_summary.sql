WITH books AS (
    SELECT
        book_id,
        count(DISTINCT user_id) AS shelf_users,
        count(DISTINCT user_id) FILTER (is_read = 1) AS reader_count,
        count(*) FILTER (is_read = 1 AND is_reviewed = 1 AND rating > 0) AS rating_count,
        avg(rating) FILTER (is_read = 1 AND is_reviewed = 1 AND rating > 0) AS mean_rating
    FROM interactions
    WHERE book_id IS NOT NULL
    GROUP BY book_id
)
SELECT
    *,
    rank() OVER most_read AS popularity_rank,
    sum(reader_count) OVER most_read / nullif(sum(reader_count) OVER (), 0) AS head_share
FROM books
WINDOW most_read AS (ORDER BY reader_count DESC)
