SELECT job_id, job_number, job_name, job_type, status, close_reason, date_added, last_update, division,
       referral_category, referred_by, loss_address, first_name, last_name
FROM ops_job_detail d
WHERE NOT EXISTS (SELECT 1 FROM job_master m WHERE m.active AND m.job = d.job_number)
