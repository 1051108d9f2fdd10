WITH deciding AS (
    SELECT *
    FROM shelf_events
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    ) = 1
)
SELECT user_id, book_id, is_read, rating, is_reviewed, event_id, event_time
FROM deciding
WHERE is_removed IS DISTINCT FROM 1
