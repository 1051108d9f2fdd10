WITH documents AS (
    SELECT file_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS entries
    FROM factor_files
),
entries AS (
    SELECT file_id, generate_subscripts(entries, 1)::INTEGER AS entry_no, unnest(entries) AS entry
    FROM documents
),
parsed AS (
    SELECT
        file_id,
        entry_no,
        try_cast(entry ->> 0 AS BIGINT) AS book_id,
        [
            try_cast(x AS DOUBLE) FOR x IN json_extract(entry, '$[1][*]')
            IF json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(x AS DOUBLE))
        ] AS features
    FROM entries
    WHERE json_array_length(entry) = 2
        AND json_type(entry, '$[0]') IN ('BIGINT', 'UBIGINT')
        AND json_array_length(entry, '$[1]') = 20
)
SELECT * FROM parsed WHERE book_id IS NOT NULL AND len(features) = 20
