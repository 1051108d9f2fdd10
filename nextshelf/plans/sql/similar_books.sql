WITH books AS (
    SELECT book_id, features::DOUBLE[] AS v FROM book_factors WHERE list_dot_product(v, v) > 0
)
SELECT
    book_id,
    (row_number() OVER (
        PARTITION BY book_id ORDER BY round(cosine_sim, 6) DESC, similar_book_id
    ))::INTEGER AS place,
    similar_book_id,
    cosine_sim
FROM (
    SELECT a.book_id, b.book_id AS similar_book_id, list_cosine_similarity(a.v, b.v) AS cosine_sim
    FROM books a JOIN books b ON a.book_id <> b.book_id
)
QUALIFY place <= 10
