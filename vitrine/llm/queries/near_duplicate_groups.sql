WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), uses AS MATERIALIZED (
    SELECT row_no, shingle, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM uses a JOIN uses b ON a.shingle = b.shingle AND a.row_no != b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no)
), lowest AS (
    SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM worded
JOIN lowest USING (row_no)
LEFT JOIN (SELECT DISTINCT row_no, size FROM uses) USING (row_no)
