SELECT entity_id AS task_id, json_id(doc, 'job_id') AS job_id, json_text(doc, 'action_title') AS action_title,
       json_text(doc, '$.assignee.FirstName') || ' ' || json_text(doc, '$.assignee.LastName') AS assignee,
       try_cast(left(json_text(doc, 'due_date'), 10) AS DATE) AS due_date,
       try_cast(left(json_text(doc, 'completed_date'), 10) AS DATE) AS completed_date,
       json_text(doc, 'exception_reason') AS exception_reason, json_text(doc, 'note') AS note
FROM latest_documents WHERE feed = 'compliance_task'
