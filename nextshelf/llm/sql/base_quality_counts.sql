-- The counts behind the base quality rules, and the verdict of those rules.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), phrases AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY row_id ORDER BY place)
), repeats AS (
    SELECT row_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS repeated
    FROM repeats, range(3) AS steps(step) GROUP BY row_id
)
SELECT doc_id,
       len(words)::BIGINT AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g'))::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]'))::BIGINT AS n_symbols,
       (len(lines) - len(list_distinct(lines)))::BIGINT AS n_dup_lines,
       coalesce(repeated, 0)::BIGINT AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(repeated, 0) > 50 * len(words) AS base_failed
FROM docs LEFT JOIN covered USING (row_id)
