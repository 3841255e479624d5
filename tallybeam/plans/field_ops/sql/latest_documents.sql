-- The newest deliveries of each entity, ties included.
SELECT feed, entity_id, doc FROM parsed_documents QUALIFY modified = max(modified) OVER (PARTITION BY feed, entity_id)
