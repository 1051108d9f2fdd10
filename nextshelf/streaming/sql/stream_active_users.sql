WITH deciding AS (
    SELECT *
    FROM shelf_events
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    ) = 1
),
states AS (
    SELECT 'before' AS state, user_id, is_read, rating, is_reviewed FROM interactions
    UNION ALL
    SELECT 'after', user_id, is_read, rating, is_reviewed
    FROM interactions ANTI JOIN deciding USING (user_id, book_id)
    UNION ALL
    SELECT 'after', user_id, is_read, rating, is_reviewed
    FROM deciding
    WHERE is_removed IS DISTINCT FROM 1
),
users AS (
    SELECT
        user_id,
        count(*) FILTER (state = 'before') AS snapshot_rows,
        count(*) FILTER (state = 'after') AS current_rows
    FROM states
    WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    *,
    CASE
        WHEN current_rows <= 10 THEN 'left'
        WHEN snapshot_rows <= 10 THEN 'joined'
        ELSE 'stayed'
    END AS status
FROM users
WHERE snapshot_rows > 10 OR current_rows > 10
