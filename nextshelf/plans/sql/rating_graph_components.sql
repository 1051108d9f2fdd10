WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, book_id FROM train_ratings WHERE book_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT unnest([user_id, first_user]) AS a, unnest([first_user, user_id]) AS b
    FROM (SELECT user_id, min(user_id) OVER (PARTITION BY book_id) AS first_user FROM links)
),
reached (user_id, origin) AS (
    SELECT a, a FROM neighbours GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = user_id WHERE b > origin
),
members AS (
    SELECT user_id, min(origin) AS component_id FROM reached GROUP BY user_id
),
components AS (
    SELECT component_id, count(DISTINCT user_id) AS user_count, count(DISTINCT book_id) AS book_count
    FROM members JOIN links USING (user_id)
    GROUP BY component_id
)
SELECT * FROM members JOIN components USING (component_id)
