SELECT *, (SELECT max(p.transaction_date) FROM job_cost_txn p WHERE p.job = g.job AND p.batch = g.batch)
       AS transaction_date
FROM described_gl_lines g
WHERE account_number = '5055.00'
