WITH versions AS (
    SELECT entity_id AS job_id, modified,
           [json_amount(doc, 'total_estimates'),
               json_amount(doc, 'total_job_cost')] AS totals
    FROM parsed_documents
    WHERE feed = 'accounting_summary' AND modified IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, modified ORDER BY payload DESC NULLS LAST) = 1
),
changes AS (SELECT * FROM versions QUALIFY totals IS DISTINCT FROM lag(totals) OVER (PARTITION BY job_id
    ORDER BY modified))
SELECT job_id, modified AS valid_from,
       coalesce(lead(modified) OVER in_order - INTERVAL 1 MILLISECOND, TIMESTAMP '9999-12-31 23:59:59.999') AS valid_to,
       lead(modified) OVER in_order IS NULL AS active,
       totals[1] AS total_estimates, totals[2] AS total_job_cost
FROM changes
WINDOW in_order AS (PARTITION BY job_id ORDER BY modified)
