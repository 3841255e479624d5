SELECT record_id, code.description AS name, coalesce(status IN ('In progress', 'Unstarted'), false) AS is_active,
       'Job_Number' AS lookup, '' AS description, cost_code AS external_ref_num,
       format('{} | {}', job, cost_code) AS external_ref_code, '' AS chart_of_accounts, 'No' AS is_default,
       format('{} ({})', code.description, job) AS unique_job, synced
FROM (SELECT record_id, synced, job_cost_code.* FROM app_records WHERE kind = 'job_cost_code') code
