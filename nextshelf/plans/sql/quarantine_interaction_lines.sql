WITH fields AS (
    SELECT *, [regexp_replace(x, '^"(.*)"$', '\1') FOR x IN string_split(line_text, ',')] AS f
    FROM interaction_lines
    WHERE line_no <> 1
),
numbers AS (
    SELECT *, [try_cast(regexp_extract(x, '^[+-]?[0-9]+$') AS BIGINT) FOR x IN f] AS n FROM fields
),
checked AS (
    SELECT
        file_id,
        line_no,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN f = ['user_id', 'book_id', 'is_read', 'rating', 'is_reviewed'] THEN 'repeated_header'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN list_contains(f, '') THEN 'missing_value'
            WHEN list_count(n) < 5 OR list_count([try_cast(x AS INTEGER) FOR x IN n[3:5]]) < 3
                THEN 'not_integer'
            WHEN n[3] NOT IN (0, 1) OR n[5] NOT IN (0, 1) OR n[4] NOT BETWEEN 0 AND 5
                THEN 'out_of_range'
        END AS reason,
        line_text
    FROM numbers
)
SELECT * FROM checked WHERE reason IS NOT NULL
