WITH entries (source, row_id, dbid, job, invoice, entry_date, detail, amount, deleted) AS (
    SELECT 'job_cost_txn', row_id, dbid, job, invoice, accounting_date, transaction_type, amount::DECIMAL(28, 2),
           deleted
    FROM job_cost_txn
    UNION ALL
    SELECT 'gl_txn', row_id, dbid, job, NULL, accounting_date, transaction_desc,
           coalesce(debit, 0) + coalesce(credit, 0), deleted
    FROM gl_txn
    UNION ALL
    SELECT 'ar_txn', row_id, dbid, job, invoice, accounting_date, transaction_type, amount, deleted FROM ar_txn
    UNION ALL
    SELECT 'ar_activity', row_id, dbid, job, invoice, activity_date, activity_type, amount, deleted FROM ar_activity
)
SELECT 'invoice' AS kind, invoice AS key_value, * FROM entries
WHERE invoice <> '' AND invoice IN (SELECT invoice FROM invoice_posting_audit WHERE finding <> 'agrees')
UNION ALL
SELECT 'job', job, * FROM entries
WHERE job IN (SELECT key_value FROM orphan_reference_audit WHERE link <> 'ar_txn.customer')
