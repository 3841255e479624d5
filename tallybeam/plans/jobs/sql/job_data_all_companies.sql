SELECT dbid, job, description, customer_name, cost_account_prefix, report_status, total_contract, size_group,
       jtd_cost, jtd_work_billed, jtd_payments, ops_status, date_paid, rebuild_conversion, cost_rate,
       prev_report_status, prev_total_contract, prev_jtd_cost, prev_jtd_work_billed
FROM (
    SELECT * FROM job_week_over_week
    UNION ALL BY NAME
    SELECT *, '99-83' AS cost_account_prefix FROM books_job_data
)
