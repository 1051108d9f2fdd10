SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id))::INTEGER AS place,
    book_id,
    score
FROM (
    SELECT user_id, book_id, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM (FROM user_factors SEMI JOIN val_ratings USING (user_id)) u, book_factors b
)
QUALIFY place <= 500
