SELECT version_id, format('{} ({})', description, job) AS name, coalesce(status = 'In progress', false) AS is_active,
       'Job Number' AS lookup, description, job AS external_ref_num, job AS external_ref_code, '' AS chart_of_accounts,
       '' AS parent_external_ref_code, 'No' AS is_default, synced
FROM job_master WHERE active
