SELECT DISTINCT d.job_id, d.job_number, d.job_name, d.job_type, d.status, d.close_reason, d.date_added, d.division,
       d.referral_category,
       coalesce(isfinite(try_cast(replace(d.job_number, '-', '') AS DOUBLE)), false) AS temp_job_flag,
       c.associated_job_number, c.associated_job_type, c.associated_job_name, c.rebuild_conversion,
       if(d.job_type = 'Emergency Services' AND NOT starts_with(d.job_number, '-PAS') AND (
              c.associated_job_type = 'Rebuild'
              OR (c.associated_job_type IS NULL
                  AND (d.is_open OR (d.status = 'Closed' AND d.close_reason IS DISTINCT FROM 'Internal Error')))
          ), 1, 0) AS potential_conversion,
       if(d.status = 'Closed', if(s.total_job_cost = 0, 'Unsold', 'Closed'),
          if(d.status IN ('Unknown Status', 'Pending Sales'), 'Unstarted', 'WIP')) AS accounting_status
FROM staged_jobs d
LEFT JOIN job_conversion c ON c.job_id = d.job_id AND c.rebuild_conversion = 1
LEFT JOIN ops_accounting_summary s ON s.job_id = d.job_id
