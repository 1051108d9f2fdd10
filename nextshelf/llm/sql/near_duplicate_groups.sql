-- Components and links of the documents whose sets of word 5-grams have a similarity of 0.8 or more.
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                     lead(word, 4) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY row_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id
), pairs AS (
    SELECT a.row_id AS a, b.row_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_id <> b.row_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.row_id = a JOIN sizes y ON y.row_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
), reached(row_id, other_id) AS (
    SELECT row_id, doc_id FROM docs
    UNION
    SELECT a, other_id FROM reached JOIN links ON b = row_id
)
SELECT doc_id,
       coalesce(size, 0)::BIGINT AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.row_id = docs.row_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = docs.row_id)::BIGINT AS n_links
FROM docs LEFT JOIN sizes USING (row_id)
