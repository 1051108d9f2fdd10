WITH deciding AS (
    SELECT *
    FROM shelf_events
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    ) = 1
),
shelved AS (
    SELECT user_id, book_id FROM interactions ANTI JOIN deciding USING (user_id, book_id)
    UNION
    SELECT user_id, book_id FROM deciding WHERE is_removed IS DISTINCT FROM 1
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id))::INTEGER AS place,
    book_id,
    score
FROM (
    SELECT user_id, book_id, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM (FROM user_factors SEMI JOIN deciding USING (user_id)) u, book_factors b
)
ANTI JOIN shelved USING (user_id, book_id)
QUALIFY place <= 10
