WITH fields AS (
    SELECT [
        regexp_extract(field, '^"?([+-]?[0-9]+)"?$', 1)
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
    ] AS f
    FROM interaction_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
typed AS (
    SELECT
        try_cast(f[1] AS BIGINT) AS user_id,
        try_cast(f[2] AS BIGINT) AS book_id,
        try_cast(f[3] AS INTEGER) AS is_read,
        try_cast(f[4] AS INTEGER) AS rating,
        try_cast(f[5] AS INTEGER) AS is_reviewed
    FROM fields
)
SELECT * FROM typed
