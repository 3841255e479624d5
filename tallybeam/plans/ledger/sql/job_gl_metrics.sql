SELECT dbid, batch, g.account AS full_account, job, accounting_date, date_stamp, transaction_desc,
       left(g.account, 5) AS division, right(g.account, 7) AS account,
       sum(g.credit)::DECIMAL(28, 2) AS credit, sum(g.debit)::DECIMAL(28, 2) AS debit,
       (sum(g.credit) + sum(g.debit))::DECIMAL(28, 2) AS balance
FROM gl_txn g
WHERE NOT deleted AND floor(try_cast(right(g.account, 7) AS DOUBLE) / 1000) IN (4, 5, 6, 7)
GROUP BY ALL
