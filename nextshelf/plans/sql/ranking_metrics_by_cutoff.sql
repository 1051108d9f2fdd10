WITH held_out AS (
    SELECT 'val' AS split, * FROM val_ratings
    UNION ALL
    SELECT 'test', * FROM test_ratings
),
cutoffs AS (
    SELECT * FROM (VALUES ('val'), ('test')) splits (split), (VALUES (10), (100), (500)) ks (k)
),
relevant AS (
    SELECT DISTINCT split, user_id, book_id
    FROM held_out SEMI JOIN user_factors USING (user_id)
    WHERE book_id IS NOT NULL
),
lists AS (
    SELECT
        user_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id))::INTEGER AS place,
        book_id,
        score
    FROM (
        SELECT user_id, book_id, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
        FROM (FROM user_factors SEMI JOIN relevant USING (user_id)) u, book_factors b
    )
    QUALIFY place <= 500
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY split, user_id ORDER BY place NULLS LAST) AS hit_no
    FROM relevant LEFT JOIN lists USING (user_id, book_id)
),
users AS (
    SELECT
        split, k, user_id,
        count(*) AS books,
        count(*) FILTER (place <= k) AS hits,
        coalesce(sum(hit_no / place) FILTER (place <= k), 0) AS precisions,
        coalesce(sum(1 / log2(place + 1)) FILTER (place <= k), 0) AS gain,
        sum(1 / log2(hit_no + 1)) FILTER (hit_no <= k) AS best_gain
    FROM placed JOIN cutoffs USING (split)
    GROUP BY split, k, user_id
)
SELECT
    split, k,
    count(user_id) AS user_count,
    avg(precisions / books) AS mean_avg_precision,
    avg(hits / k) AS precision_at_k,
    avg(hits / books) AS recall_at_k,
    avg(gain / best_gain) AS ndcg_at_k
FROM cutoffs LEFT JOIN users USING (split, k)
GROUP BY split, k
