SELECT e.record_id AS entry_id, i.record_id AS itemization_id, a.record_id AS allocation_id, e.transaction_date,
       e.approved_amount, e.posted_amount, e.expense_type_name, e.vendor_description, e.org_unit_1, e.org_unit_2,
       right(e.org_unit_2[:12], 11) AS job_number,
       r.expense_report.approval_status_name, r.expense_report.payment_status_name,
       a.allocation.account_code_1 AS account_code, a.allocation.custom_1_code AS division,
       a.allocation.custom_2_code AS allocation_job_number
FROM (SELECT record_id, expense_entry.* FROM app_records WHERE kind = 'expense_entry') e
LEFT JOIN app_records r ON r.kind = 'expense_report' AND r.record_id = e.report_id
LEFT JOIN app_records i ON i.kind = 'itemization' AND i.itemization.expense_entry_id = e.record_id
LEFT JOIN app_records a ON a.kind = 'allocation' AND a.allocation.itemization_id = i.record_id
