WITH ar AS (
    SELECT dbid, job, invoice, count(*) AS lines, sum(amount) AS amount, min(accounting_date) AS first_day
    FROM ar_txn
    WHERE NOT deleted AND transaction_type IN ('Issued invoice', 'Invoice') AND job IS NOT NULL
    GROUP BY ALL
),
jc AS (
    SELECT dbid, job, invoice, count(*) AS lines, sum(amount) AS amount, min(accounting_date) AS first_day,
           count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM job_gl_metrics g
               WHERE g.dbid = l.dbid AND g.job = l.job AND g.batch = l.batch AND g.full_account = l.full_account
                 AND g.accounting_date = l.accounting_date
           )) AS unmatched
    FROM job_cost_lines l
    WHERE transaction_type = 'Work billed' AND job IS NOT NULL
    GROUP BY dbid, job, invoice
)
SELECT coalesce(ar.dbid, jc.dbid) AS dbid, coalesce(ar.job, jc.job) AS job, coalesce(ar.invoice, jc.invoice) AS invoice,
       coalesce(ar.lines, 0) AS ar_lines, coalesce(ar.amount, 0)::DECIMAL(28, 2) AS ar_amount, ar.first_day AS ar_date,
       coalesce(jc.lines, 0) AS jc_lines, coalesce(jc.amount, 0)::DECIMAL(28, 2) AS jc_amount, jc.first_day AS jc_date,
       coalesce(unmatched, 0) AS lines_not_in_ledger,
       CASE WHEN jc_lines = 0 THEN 'not in job cost' WHEN ar_lines = 0 THEN 'not in receivables'
            WHEN ar_amount <> jc_amount THEN 'amount differs' WHEN ar_date IS DISTINCT FROM jc_date THEN 'date differs'
            WHEN unmatched > 0 THEN 'not in ledger' ELSE 'agrees' END AS finding
FROM ar FULL JOIN jc ON ar.dbid = jc.dbid AND ar.job = jc.job AND ar.invoice IS NOT DISTINCT FROM jc.invoice
