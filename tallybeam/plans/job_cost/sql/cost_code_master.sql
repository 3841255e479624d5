SELECT record_id, job || '-' || cost_code AS jc_key, job, cost_code, extra, description, status, estimate
FROM (SELECT record_id, job_cost_code.* FROM app_records WHERE kind = 'job_cost_code')
WHERE NOT deleted AND NOT ends_with(cost_code, '-000') AND extra <> '99-FCA'
