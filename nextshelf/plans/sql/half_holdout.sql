WITH ranked AS (
    SELECT
        user_id, book_id, rating,
        percent_rank() OVER (PARTITION BY user_id ORDER BY book_id NULLS FIRST) AS percent_50
    FROM interactions
    WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND user_id IS NOT NULL
)
SELECT *, CASE WHEN percent_50 < 0.5 THEN 'train' ELSE 'holdout' END AS split FROM ranked
