WITH ratings AS (
    SELECT DISTINCT *
    FROM shelf_events
    WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND is_removed IS DISTINCT FROM 1
        AND user_id IS NOT NULL AND book_id IS NOT NULL
),
cold (side, entity_id, event_time) AS (
    SELECT 'user', user_id, event_time FROM ratings ANTI JOIN user_factors USING (user_id)
    UNION ALL
    SELECT 'book', book_id, event_time FROM ratings ANTI JOIN book_factors USING (book_id)
)
SELECT
    side, entity_id,
    count(*) AS event_count,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM cold
GROUP BY side, entity_id
