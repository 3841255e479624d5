WITH job_side (dbid_jc, batch_jc, full_account_jc, year_jc, month_jc, jc_amount) AS (
    SELECT dbid, batch, full_account, year(accounting_date)::INTEGER, month(accounting_date)::INTEGER,
           sum(amount)::DECIMAL(28, 2)
    FROM job_cost_lines GROUP BY ALL
),
ledger_side (dbid_gl, batch_gl, full_account_gl, year_gl, month_gl, gl_amount) AS (
    SELECT dbid, batch, full_account, year(accounting_date)::INTEGER, month(accounting_date)::INTEGER,
           sum(-balance)::DECIMAL(28, 2)
    FROM job_gl_metrics GROUP BY ALL
)
SELECT *, list_sum([jc_amount, -gl_amount])::DECIMAL(28, 2) AS variance
FROM job_side
FULL JOIN ledger_side ON dbid_jc = dbid_gl AND batch_jc = batch_gl AND full_account_jc = full_account_gl
                     AND year_jc = year_gl AND month_jc = month_gl
