-- Job details, marked where the job is sold and still open.
SELECT *, status IN ('Work in Progress', 'Invoice Pending', 'Pre-Production', 'Accounts Receivable',
                     'Waiting for Final Closure', 'Completed without Paperwork') AS is_open
FROM ops_job_detail
