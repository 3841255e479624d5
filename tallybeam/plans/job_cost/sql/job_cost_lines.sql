SELECT row_id, dbid, job, cost_code, job || '-' || cost_code AS jc_key, category, transaction_type,
       transaction_date, accounting_date, amount,
       coalesce(credit_account, debit_account) AS full_account,
       left(full_account, 5) AS division, right(full_account, 7) AS account,
       batch, invoice, vendor, description, date_stamp, time_stamp, operator_stamp
FROM job_cost_txn
WHERE NOT deleted AND NOT ends_with(cost_code, '-000')
