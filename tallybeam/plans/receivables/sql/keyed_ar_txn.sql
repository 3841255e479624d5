-- Live receivable transactions that have an invoice key.
SELECT *, concat(upper(customer), upper(invoice), upper(job), upper(dbid)) AS unique_id
FROM ar_txn
WHERE NOT deleted AND unique_id <> dbid
