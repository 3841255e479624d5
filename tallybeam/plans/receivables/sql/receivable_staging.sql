SELECT dbid, accounting_date, credit_account AS full_account, batch, batch_source, job, amount_type, transaction_type,
       invoice, application_of_origin, year(accounting_date)::INTEGER AS year, month(accounting_date)::INTEGER AS month,
       left(credit_account, 5) AS division, right(credit_account, 7) AS account, sum(amount)::DECIMAL(28, 2) AS amount
FROM ar_txn
WHERE NOT deleted
GROUP BY ALL
