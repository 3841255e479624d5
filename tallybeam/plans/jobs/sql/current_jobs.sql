SELECT version_id, dbid, job, description, ar_customer, cost_account_prefix, size, revised_comp_date,
       actual_complete_date, date_stamp, jtd_cost, jtd_work_billed, jtd_payments, report_status, total_contract,
       CASE report_status
           WHEN 'WIP' THEN coalesce(list_max([actual_start_date, revised_start_date]), estimated_start_date)
           WHEN 'Complete' THEN revised_comp_date
           WHEN 'Closed' THEN coalesce(actual_complete_date, revised_comp_date)
       END AS new_date,
       (revised_comp_date - revised_start_date)::INTEGER AS production_cycle,
       right(left(job, 5), 2) AS job_type_number,
       size_group
FROM job_versions
JOIN size_groups ON coalesce(total_contract, 100001) > above AND coalesce(total_contract, 100001) <= up_to
WHERE active
