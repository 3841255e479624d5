SELECT row_id, dbid, batch, run_number, account, left(account, 5) AS division, right(account, 7) AS gl_account, job,
       accounting_date, debit, credit, transaction_desc, application_of_origin, date_stamp
FROM gl_txn
WHERE NOT deleted AND dbid = 'ALDER'
