WITH split AS (
    SELECT doc_id, row_number() OVER () AS row_key, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), numbered AS MATERIALIZED (
    SELECT doc_id, row_key, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
    FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM numbered
), widespread AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT line_key, doc_id FROM keyed WHERE length(line_key) >= 40)
    GROUP BY line_key
    HAVING count(*) >= 5
), judged AS (
    SELECT keyed.*, widespread.line_key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS is_dropped
    FROM keyed LEFT JOIN widespread ON keyed.line_key = widespread.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_number) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id, row_key
