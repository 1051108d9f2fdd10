WITH RECURSIVE pairs AS (
    SELECT user_id, book_id, max(rating) AS rating
    FROM interactions
    WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0
        AND user_id IS NOT NULL AND book_id IS NOT NULL
    GROUP BY ALL
),
passes AS (
    SELECT *, false AS is_stable FROM pairs
    UNION ALL
    SELECT user_id, book_id, rating, bool_and(stays) OVER ()
    FROM (
        SELECT
            *,
            count(*) OVER (PARTITION BY user_id) > 10
                AND count(*) OVER (PARTITION BY book_id) >= 3 AS stays
        FROM passes
        WHERE NOT is_stable
    )
    QUALIFY stays
)
SELECT user_id, book_id, rating FROM passes WHERE is_stable
