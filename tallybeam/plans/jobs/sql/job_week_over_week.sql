SELECT DISTINCT j.version_id, j.dbid, j.job, j.description, j.cost_account_prefix, j.report_status, j.total_contract,
       j.size_group, j.jtd_cost, j.jtd_work_billed, j.jtd_payments, j.rebuild_conversion, j.ops_status, j.date_paid,
       c.name AS customer_name, r.cost_rate,
       w.report_status AS prev_report_status, w.total_contract AS prev_total_contract, w.jtd_cost AS prev_jtd_cost,
       w.jtd_work_billed AS prev_jtd_work_billed, w.job_complete AS prev_job_complete,
       w.revised_comp_date AS prev_revised_comp_date, w.actual_complete_date AS prev_actual_complete_date,
       w.estimated_cost_override AS prev_estimated_cost_override, w.percent_complete AS prev_percent_complete
FROM job_data j
JOIN estimated_cost_rate r ON r.version_id = j.version_id
JOIN job_master m ON m.version_id = j.version_id
LEFT JOIN ar_customer c ON c.customer = m.ar_customer
LEFT JOIN job_snapshot_last_sunday w ON w.job = j.job AND w.dbid = j.dbid
