WITH held_out AS (
    SELECT 'val' AS split, user_id, book_id FROM val_ratings
    UNION
    SELECT 'test', user_id, book_id FROM test_ratings
),
books AS (
    SELECT book_id, features, count(DISTINCT user_id) AS popularity
    FROM book_factors LEFT JOIN train_ratings USING (book_id)
    GROUP BY book_id, features
),
scores AS (
    SELECT
        user_id,
        book_id,
        popularity,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM user_factors u, books b
),
standings AS (
    SELECT
        user_id,
        book_id,
        count(*) OVER (PARTITION BY user_id) AS book_count,
        (rank() OVER by_model + count(*) OVER by_model) / 2 AS model_rank,
        (rank() OVER by_popularity + count(*) OVER by_popularity) / 2 AS popularity_rank
    FROM scores
    WINDOW
        by_model AS (PARTITION BY user_id ORDER BY score),
        by_popularity AS (PARTITION BY user_id ORDER BY popularity)
),
users AS (
    SELECT
        split,
        nullif(count(*) * (max(book_count) - count(*)), 0) AS pairs,
        (sum(model_rank) - count(*) * (count(*) + 1) / 2) / pairs AS auc,
        (sum(popularity_rank) - count(*) * (count(*) + 1) / 2) / pairs AS baseline
    FROM held_out JOIN standings USING (user_id, book_id)
    GROUP BY split, user_id
)
SELECT
    split,
    count(auc) AS user_count,
    count(*) FILTER (auc > baseline) AS users_gaining,
    avg(auc) AS model_auc,
    avg(baseline) AS popularity_auc,
    avg(auc - baseline) AS mean_gain,
    stddev_samp(auc - baseline) / sqrt(count(auc)) AS gain_std_error
FROM (VALUES ('val'), ('test')) splits(split) LEFT JOIN users USING (split)
GROUP BY split
