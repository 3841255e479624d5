WITH paid (job_payroll, month_payroll, payroll_amount) AS (
    SELECT job_number, date_trunc('month', date_worked)::DATE, sum(wages)::DECIMAL(28, 2)
    FROM payroll_decoded GROUP BY ALL
),
posted (job_jc, month_jc, jc_amount) AS (
    SELECT job, date_trunc('month', transaction_date)::DATE, sum(amount)::DECIMAL(28, 2)
    FROM job_cost_lines WHERE transaction_type = 'PR cost' GROUP BY ALL
)
SELECT *, list_sum([payroll_amount, -jc_amount])::DECIMAL(28, 2) AS variance
FROM paid FULL JOIN posted ON job_payroll = job_jc AND month_payroll = month_jc
