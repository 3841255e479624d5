WITH entries (job, source, row_id, dbid, entry_date, detail, amount, deleted) AS (
    SELECT job, 'job_cost_txn', row_id, dbid, accounting_date, transaction_type, amount::DECIMAL(28, 2), deleted
    FROM job_cost_txn
    UNION ALL
    SELECT job, 'gl_txn', row_id, dbid, accounting_date, transaction_desc, coalesce(debit, 0) + coalesce(credit, 0),
           deleted
    FROM gl_txn
    UNION ALL
    SELECT job, 'ar_txn', row_id, dbid, accounting_date, transaction_type, amount, deleted FROM ar_txn
    UNION ALL
    SELECT job, 'ar_activity', row_id, dbid, activity_date, activity_type, amount, deleted FROM ar_activity
)
SELECT * EXCLUDE (job), row_number() OVER (ORDER BY entry_date DESC NULLS FIRST, source, row_id) AS line_number
FROM entries WHERE job = '20-99-50000'
