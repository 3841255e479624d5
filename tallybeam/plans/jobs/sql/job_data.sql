WITH last_updated AS (
    SELECT * FROM ops_job_detail QUALIFY last_update = max(last_update) OVER (PARTITION BY job_number)
),
reached AS (SELECT job_id, process_point, max(milestone_date) AS reached_on FROM ops_job_dates GROUP BY ALL)
SELECT DISTINCT j.version_id, j.dbid, j.job, j.description, j.cost_account_prefix, j.report_status, j.total_contract,
       j.size_group, j.jtd_cost, j.jtd_work_billed, j.jtd_payments, m.rebuild_conversion, j.new_date,
       o.job_id, o.date_added, o.status AS ops_status, o.provider_loss_category, o.referral_category,
       carrier.company_name AS carrier_name,
       (SELECT max(x.tpa_company_name) FROM external_participants x WHERE x.job_id = o.job_id) AS tpa_company_name,
       s.total_estimates,
       (SELECT reached_on FROM reached r WHERE r.job_id = o.job_id AND process_point = 'Date of COS') AS date_of_cos,
       (SELECT reached_on FROM reached r WHERE r.job_id = o.job_id AND process_point = 'Date Paid') AS date_paid,
       (SELECT reached_on FROM reached r WHERE r.job_id = o.job_id AND process_point = 'Date of Majority Completion')
           AS date_majority_complete,
       (SELECT reached_on FROM reached r WHERE r.job_id = o.job_id AND process_point = 'Date Target Completion')
           AS date_target_completion
FROM current_jobs j
JOIN job_rebuild_matching m ON m.version_id = j.version_id
LEFT JOIN last_updated o ON o.job_number = j.job
LEFT JOIN external_participants carrier ON carrier.job_id = o.job_id AND carrier.relationship_type = 'InsuranceCompany'
LEFT JOIN ops_accounting_summary s ON s.job_id = o.job_id
