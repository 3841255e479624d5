SELECT feed, entity_id, modified, payload
FROM parsed_documents
WHERE modified IS NOT NULL AND json_type(doc) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY feed, entity_id ORDER BY modified DESC, payload DESC) = 1
