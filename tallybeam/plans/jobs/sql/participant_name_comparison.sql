SELECT p.job_id, p.job_number, p.estimator AS ops_estimator, p.supervisor AS ops_supervisor,
       p.marketing AS ops_marketing, p.coordinator AS ops_coordinator, p.quality_control AS ops_quality_control,
       p.accounting AS ops_accounting, m.cost_account_prefix, m.estimator, m.supervisor, m.marketing
FROM participants_pivot p
LEFT JOIN job_master m ON m.active AND m.job = p.job_number
