WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM worded
), shingled AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM placed
    WHERE next_word IS NOT NULL OR n_words = 1
), sized AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingled GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS node, two.doc_id AS other, count(*) AS common
    FROM shingled AS one JOIN shingled AS two USING (shingle)
    GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT node, other
    FROM overlapping JOIN sized AS one ON node = one.doc_id JOIN sized AS two ON other = two.doc_id
    WHERE 100 * common >= 80 * (one.n_shingles + two.n_shingles - common)
), reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN linked ON member = node
), grouped AS (
    SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sized USING (doc_id) LEFT JOIN grouped USING (doc_id)
