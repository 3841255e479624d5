SELECT DISTINCT job_id, job_number FROM ops_job_detail
