WITH won AS (
    SELECT d.* FROM staged_jobs d JOIN job_milestones m ON m.job_id = d.job_id
    WHERE is_open OR (status = 'Closed' AND date_of_majority_completion IS NOT NULL
                      AND regexp_full_match(close_reason, 'Completed – Paid in Full ?'))
)
SELECT DISTINCT a.job_id, a.job_number, a.job_type, a.status, b.job_id AS associated_job_id,
       b.job_number AS associated_job_number, b.job_type AS associated_job_type, b.status AS associated_status,
       b.job_name AS associated_job_name,
       if(a.job_type = 'Emergency Services', 1, 0) AS potential_conversion,
       if(a.job_type IN ('Emergency Services', 'Rebuild') AND b.job_type IN ('Emergency Services', 'Rebuild'), 1, 0)
           AS rebuild_conversion
FROM won a JOIN won b ON b.job_id = a.associated_job_id
