WITH any_company AS (SELECT DISTINCT * EXCLUDE (is_own) FROM header_candidates),
earlier AS (SELECT dbid, count(*) AS rows_before, count(DISTINCT unique_id) AS ids FROM any_company GROUP BY dbid),
later AS (SELECT dbid, count(*) AS kept_rows, count(DISTINCT unique_id) AS kept_ids FROM invoice_headers GROUP BY dbid)
SELECT dbid, rows_before, coalesce(kept_rows, 0) AS rows_after, ids - coalesce(kept_ids, 0) AS ids_lost
FROM earlier LEFT JOIN later USING (dbid)
