WITH memberships AS (
    SELECT DISTINCT book_id, genre FROM book_genres WHERE book_id IS NOT NULL AND genre IS NOT NULL
),
components AS (
    SELECT genre, generate_subscripts(features, 1) AS dim, unnest(features)::DOUBLE AS x
    FROM memberships JOIN book_factors USING (book_id)
),
axes AS (
    SELECT genre, dim, count(*) AS books, avg(x) AS mean, var_pop(x) AS variance
    FROM components
    GROUP BY genre, dim
),
genres AS (
    SELECT
        genre,
        max(books) AS book_count,
        sqrt(sum(variance)) AS spread,
        list(mean ORDER BY dim) AS centre
    FROM axes
    GROUP BY genre
)
SELECT
    a.genre, a.book_count, a.spread,
    b.genre AS nearest_genre,
    list_distance(a.centre, b.centre) AS nearest_distance
FROM genres a LEFT JOIN genres b ON a.genre <> b.genre
QUALIFY row_number() OVER (PARTITION BY a.genre ORDER BY round(nearest_distance, 9), b.genre) = 1
