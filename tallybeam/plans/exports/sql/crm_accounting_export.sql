WITH sent (export_name, dbid, amount) AS (
    SELECT 'jobs', dbid, coalesce(revised_contract_amount, 0) FROM job_master WHERE active
    UNION ALL
    SELECT 'ledger', dbid, coalesce(debit, 0) + coalesce(credit, 0) FROM gl_txn
)
SELECT export_name, dbid, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS control_total FROM sent GROUP BY ALL
