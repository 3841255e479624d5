-- One company's ledger lines, deleted or not, with the description of their job.
SELECT row_id, account, left(account, 5) AS division, right(account, 7) AS account_number, accounting_date, run_number,
       batch, job, debit, credit, transaction_desc,
       (SELECT arg_max_null(description, version_id) FROM job_master m
        WHERE m.active AND m.dbid = g.dbid AND m.job = g.job) AS job_desc
FROM gl_txn g
WHERE dbid = 'ALDER'
