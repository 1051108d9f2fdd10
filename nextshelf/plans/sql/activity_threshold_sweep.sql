WITH thresholds (threshold) AS (
    VALUES (0), (5), (10), (20), (50), (100)
),
rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_rows
    FROM interactions
    WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND user_id IS NOT NULL
)
SELECT
    threshold,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT book_id) AS book_count,
    count(user_id) AS row_count,
    count(user_id) / nullif((SELECT count(*) FROM rated), 0) AS row_share,
    avg(rating) AS mean_rating
FROM thresholds LEFT JOIN rated ON user_rows > threshold
GROUP BY threshold
