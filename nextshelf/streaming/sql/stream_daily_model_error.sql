WITH ratings AS (
    SELECT DISTINCT *
    FROM shelf_events
    WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND is_removed IS DISTINCT FROM 1
        AND event_time IS NOT NULL
),
scored AS (
    SELECT
        make_timestamp(epoch_us(event_time))::DATE AS event_date,
        epoch_us(received_at) - epoch_us(event_time) > 86400000000 AS is_late,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) - rating AS miss
    FROM ratings
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN book_factors b USING (book_id)
)
SELECT
    event_date,
    count(*) AS event_count,
    count(*) FILTER (is_late) AS late_count,
    count(miss) AS scored_count,
    sqrt(avg(miss * miss)) AS rmse
FROM scored
GROUP BY event_date
