SELECT entity_id AS job_id, json_text(item, 'DateName') AS process_point,
       json_id(item, 'DateTypeID') AS process_id,
       try_cast(left(json_text(item, 'Value'), 10) AS DATE) AS milestone_date,
       json_text(item, '$.AuditDetails.EnteredBy.FirstName') || ' '
           || json_text(item, '$.AuditDetails.EnteredBy.LastName') AS entered_by,
       try_cast(left(json_text(item, '$.AuditDetails.WhenEntered'), 10) AS DATE) AS entered_date
FROM latest_list_items WHERE list = 'dates'
