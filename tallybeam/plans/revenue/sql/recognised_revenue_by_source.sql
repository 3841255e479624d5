WITH posted AS (
    SELECT 'JC' AS source, dbid, accounting_date, full_account, invoice, job, batch, amount FROM job_cost_lines
    UNION ALL
    SELECT 'AR', dbid, accounting_date, credit_account, invoice, job, batch, amount FROM ar_txn WHERE NOT deleted
    AND job IS NULL
)
SELECT source, dbid, accounting_date, right(full_account, 7) AS account, left(full_account, 5) AS division,
       invoice, job, batch, sum(amount)::DECIMAL(28, 2) AS amount
FROM posted
WHERE account IN ('4100.00', '4125.00')
GROUP BY ALL
