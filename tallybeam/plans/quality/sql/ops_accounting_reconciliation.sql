WITH booked AS (
    SELECT job, unnest(['contract', 'cost', 'billed', 'received']) AS measure,
           unnest([sum(total_contract), sum(jtd_cost), sum(jtd_work_billed), sum(jtd_payments)]) AS amount
    FROM current_jobs GROUP BY job
),
places (job_id, measure, amount) AS (
    SELECT job_id, 'contract', max(total_estimates) FROM ops_accounting_summary GROUP BY job_id
    UNION ALL
    SELECT job_id, 'cost', max(total_job_cost) FROM ops_accounting_summary GROUP BY job_id
    UNION ALL
    SELECT job_id, 'billed', max(amount) FROM ops_invoices GROUP BY job_id, invoice_index
    UNION ALL
    SELECT job_id, 'received', max(amount) FROM ops_payments GROUP BY job_id, payment_index
),
paired AS (
    SELECT b.job, b.measure, n.job_id, b.amount::DECIMAL(28, 2) AS accounting_amount,
           sum(p.amount)::DECIMAL(28, 2) AS ops_amount
    FROM booked b
    LEFT JOIN ops_job_number_lookup n ON n.job_number = b.job
    LEFT JOIN places p ON p.job_id = n.job_id AND p.measure = b.measure
    GROUP BY ALL
)
SELECT *, (coalesce(accounting_amount, 0) - coalesce(ops_amount, 0))::DECIMAL(28, 2) AS difference,
       CASE WHEN job_id IS NULL THEN 'not in field operations'
            WHEN difference = 0 THEN 'agrees'
            WHEN accounting_amount IS NULL OR ops_amount IS NULL THEN 'figure missing'
            ELSE 'differs'
       END AS finding
FROM paired
