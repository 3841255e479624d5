WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), counted AS MATERIALIZED (
    SELECT kind, id, term, count(*) AS tf
    FROM (
        SELECT kind, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), held AS (
    SELECT id AS doc_id, term, tf,
        sum(tf) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT id) OVER () AS population,
        sum(tf) OVER () AS total_length
    FROM counted
    WHERE kind = 'document'
), impacts AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * population + 2) / (2 * df + 1)))::BIGINT
            * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * population) // total_length))) AS impact
    FROM held
), scored AS (
    SELECT id AS item_id, doc_id, sum(impact)::BIGINT AS score
    FROM counted JOIN impacts USING (term)
    WHERE kind = 'item'
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50
