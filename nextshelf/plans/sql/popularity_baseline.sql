WITH held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
train AS (
    SELECT * FROM train_ratings WHERE book_id IS NOT NULL
),
books AS (
    SELECT
        book_id,
        row_number() OVER (ORDER BY readers DESC, book_id) AS place,
        (rank() OVER (ORDER BY readers) + count(*) OVER (ORDER BY readers)) / 2 AS mid_rank
    FROM (SELECT book_id, count(DISTINCT user_id) AS readers FROM train GROUP BY book_id)
),
relevant AS (
    SELECT DISTINCT split, user_id, book_id
    FROM held_out SEMI JOIN train USING (user_id)
    WHERE book_id IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY split, user_id ORDER BY place NULLS LAST) AS hit_no
    FROM relevant LEFT JOIN books USING (book_id)
),
users AS (
    SELECT
        split, user_id,
        count(*) FILTER (place <= 10) AS hits_10,
        count(*) FILTER (place <= 500) AS hits_500,
        coalesce(sum(hit_no / place) FILTER (place <= 500), 0) / count(*) AS avg_precision,
        (sum(mid_rank) - count(place) * (count(place) + 1) / 2)
            / nullif(count(place) * ((SELECT count(*) FROM books) - count(place)), 0) AS auc
    FROM placed
    GROUP BY split, user_id
)
SELECT
    split,
    count(user_id) AS user_count,
    avg(hits_10 / 10) AS precision_at_10,
    avg(hits_500 / 500) AS precision_at_500,
    avg(avg_precision) AS mean_avg_precision,
    avg(auc) AS mean_auc
FROM (VALUES ('val'), ('test')) splits (split) LEFT JOIN users USING (split)
GROUP BY split
