WITH newest AS (SELECT entity_id, max(modified) AS modified FROM ops_feed WHERE feed = 'job_detail' GROUP BY entity_id)
SELECT DISTINCT entity_id AS job_id, path, json_type,
       if(json_type = 'number', NULL, item ->> '$') AS text_value,
       if(json_type = 'number', try_cast(item ->> '$' AS DECIMAL(38, 10)), NULL) AS number_value
FROM document_values JOIN newest USING (entity_id, modified)
WHERE feed = 'job_detail' AND json_type IN ('string', 'number', 'boolean') AND path <> '$'
