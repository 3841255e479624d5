WITH jobs AS (SELECT record_id, books_customer.* FROM app_records WHERE kind = 'books_customer'),
estimates AS (SELECT books_estimate.* FROM app_records WHERE kind = 'books_estimate'),
billing AS (
    SELECT customer_name, sum(subtotal) AS in_all, -sum(applied_amount) AS paid,
           sum(if(strftime(txn_date, '%Y-%m') = '2025-10', subtotal, 0)) AS this_month
    FROM (SELECT books_invoice.* FROM app_records WHERE kind = 'books_invoice')
    GROUP BY customer_name
)
SELECT DISTINCT j.record_id, j.name AS job, j.full_name AS customer_name, j.job_desc AS description,
       MAP {'NotAwarded': 'Void', 'Pending': 'Unstarted', 'InProgress': 'In progress', 'Closed': 'Closed'}[job_status]
           AS status,
       CASE WHEN coalesce(job_status, '0') IN ('InProgress', '0') THEN 'WIP'
            WHEN job_status = 'Pending' THEN 'Unstarted' WHEN job_status = 'Closed' THEN 'Closed'
            ELSE 'Complete' END AS report_status,
       e.total_amount::DECIMAL(28, 2) AS total_contract, g.size_group,
       b.in_all::DECIMAL(28, 2) AS jtd_work_billed, b.this_month::DECIMAL(28, 2) AS mtd_work_billed,
       b.paid::DECIMAL(28, 2) AS jtd_payments, s.total_job_cost AS jtd_cost,
       s.total_job_cost / nullif(e.total_amount * (1 - s.estimated_gp_share), 0) AS percent_complete,
       p.supervisor, p.estimator, d.status AS ops_status,
       (SELECT max(milestone_date) FROM ops_job_dates m
        WHERE m.job_id = d.associated_job_id AND process_point = 'Date Paid') AS date_paid
FROM jobs j
LEFT JOIN estimates e ON e.customer_id = j.record_id
JOIN size_groups g ON coalesce(e.total_amount, 100001) > above AND coalesce(e.total_amount, 100001) <= up_to
LEFT JOIN billing b ON b.customer_name = j.full_name
LEFT JOIN participants_pivot p ON p.job_number = j.name
LEFT JOIN ops_job_detail d ON d.job_number = j.name
LEFT JOIN ops_accounting_summary s ON s.job_id = d.job_id
WHERE j.parent_id IS NOT NULL
