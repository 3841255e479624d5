SELECT dbid, left(account, 5) AS division, max(accounting_date) AS last_posting,
       last_posting - day(last_posting)::INTEGER AS period_ending_date
FROM gl_txn
WHERE ends_with(account, '4400.00')
GROUP BY dbid, division
