WITH documents AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body END AS document FROM genre_files
),
mentions AS (
    SELECT file_id, member.key AS genre, unnest(json_extract(member.value, '$[*]')) AS element
    FROM documents, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
)
SELECT
    genre,
    try_cast(element AS BIGINT) AS book_id,
    count(*) AS mention_count,
    count(DISTINCT file_id) AS file_count
FROM mentions
WHERE json_type(element) IN ('BIGINT', 'UBIGINT') AND try_cast(element AS BIGINT) IS NOT NULL
GROUP BY ALL
