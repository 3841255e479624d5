SELECT record_id, project_id || '.' AS project_id, name, status
FROM (SELECT record_id, project.* FROM app_records WHERE kind = 'project')
WHERE NOT deleted AND (lower(status) = 'active' OR (lower(status) = 'inactive'
    AND when_modified >= TIMESTAMP '2025-08-16'))
