WITH stages (stage_no, stage_name) AS (
    VALUES (1, 'raw'), (2, 'read'), (3, 'reviewed'), (4, 'rated'), (5, 'active')
),
rated AS (
    SELECT * FROM interactions WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0
),
kept AS (
    SELECT 1 AS stage, * FROM interactions
    UNION ALL SELECT 2, * FROM interactions WHERE is_read = 1
    UNION ALL SELECT 3, * FROM interactions WHERE is_read = 1 AND is_reviewed = 1
    UNION ALL SELECT 4, * FROM rated
    UNION ALL SELECT 5, * FROM rated QUALIFY count(user_id) OVER (PARTITION BY user_id) > 10
)
SELECT
    stage_no,
    stage_name,
    count(stage) AS row_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT book_id) AS book_count,
    count(DISTINCT (user_id, book_id))
        FILTER (user_id IS NOT NULL AND book_id IS NOT NULL) AS pair_count,
    pair_count / nullif(user_count * book_count, 0) AS density
FROM stages LEFT JOIN kept ON stage = stage_no
GROUP BY stage_no, stage_name
