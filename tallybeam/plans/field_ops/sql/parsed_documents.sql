-- Every delivery, with its payload as JSON where it is well-formed.
SELECT feed, entity_id, modified, payload, try_cast(payload AS JSON) AS doc FROM ops_feed
