WITH reads AS (
    SELECT
        make_timestamp(epoch_us(event_time))::DATE - unnest(range(7))::INTEGER AS window_start,
        user_id,
        book_id
    FROM shelf_events
    WHERE is_read = 1 AND is_removed IS DISTINCT FROM 1
        AND event_time IS NOT NULL AND user_id IS NOT NULL AND book_id IS NOT NULL
),
books AS (
    SELECT window_start, book_id, count(DISTINCT user_id) AS reader_count FROM reads GROUP BY ALL
)
SELECT
    window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY reader_count DESC, book_id
    ))::INTEGER AS place,
    book_id,
    reader_count
FROM books
QUALIFY place <= 10
