WITH scores AS (
    SELECT user_id, book_id, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM user_factors u, book_factors b
),
lists AS (
    SELECT
        user_id,
        book_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id))::INTEGER AS place
    FROM scores ANTI JOIN interactions USING (user_id, book_id)
    QUALIFY place <= 10
),
deciding AS (
    SELECT *
    FROM shelf_events
    QUALIFY row_number() OVER (
        PARTITION BY user_id, book_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    ) = 1
)
SELECT
    place,
    count(*) AS recommended,
    count(event_id) AS shelved,
    count(*) FILTER (is_read = 1) AS read,
    avg(rating) FILTER (is_read = 1 AND is_reviewed = 1 AND rating > 0) AS mean_rating
FROM lists
LEFT JOIN (SELECT * FROM deciding WHERE is_removed IS DISTINCT FROM 1) USING (user_id, book_id)
GROUP BY place
