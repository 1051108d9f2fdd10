WITH held_out AS (
    SELECT * FROM val_ratings UNION ALL SELECT * FROM test_ratings
),
everything AS (
    SELECT * FROM train_ratings UNION ALL SELECT * FROM held_out
),
offences (check_name, user_id) AS (
    SELECT 'pair_in_train', user_id FROM held_out SEMI JOIN train_ratings USING (user_id, book_id)
    UNION ALL
    SELECT 'user_in_both', user_id
    FROM held_out SEMI JOIN val_ratings USING (user_id) SEMI JOIN test_ratings USING (user_id)
    UNION ALL
    SELECT 'user_not_in_train', user_id FROM held_out ANTI JOIN train_ratings USING (user_id)
    UNION ALL
    SELECT 'out_of_order', user_id
    FROM held_out h
    WHERE book_id < (SELECT max(book_id) FROM train_ratings t WHERE t.user_id = h.user_id)
    UNION ALL
    SELECT 'too_few_rows', user_id FROM everything QUALIFY count(*) OVER (PARTITION BY user_id) <= 10
    UNION ALL
    SELECT 'null_book', user_id FROM everything WHERE book_id IS NULL
)
SELECT check_name, user_id, count(*) AS row_count FROM offences GROUP BY ALL
