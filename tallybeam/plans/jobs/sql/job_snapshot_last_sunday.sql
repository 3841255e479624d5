SELECT version_id, dbid, job, valid_from, active, report_status, total_contract, job_complete, revised_comp_date,
       actual_complete_date, jtd_cost, jtd_work_billed, estimated_cost_override, percent_complete
FROM job_versions
WHERE TIMESTAMP '2025-10-12' BETWEEN valid_from AND valid_to
