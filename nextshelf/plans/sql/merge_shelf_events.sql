WITH deciding AS (
    SELECT *
    FROM shelf_events
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    ) = 1
)
SELECT user_id, book_id, is_read, rating, is_reviewed, 'snapshot' AS origin
FROM interactions ANTI JOIN deciding USING (user_id, book_id)
UNION ALL
SELECT
    user_id, book_id, is_read, rating, is_reviewed,
    CASE
        WHEN EXISTS (FROM interactions i WHERE i.user_id = d.user_id AND i.book_id = d.book_id)
            THEN 'updated'
        ELSE 'inserted'
    END
FROM deciding d
WHERE is_removed IS DISTINCT FROM 1
