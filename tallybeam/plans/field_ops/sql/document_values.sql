-- Every value of every delivery. shape is its path without the places in lists.
WITH RECURSIVE walked (delivery, feed, entity_id, modified, synced, path, shape, item) AS (
    SELECT row_number() OVER (), feed, entity_id, modified, synced, '$', '$', try_cast(payload AS JSON) FROM ops_feed
    UNION ALL
    SELECT delivery, feed, entity_id, modified, synced,
           path || coalesce('.' || names[place], '[' || (place - 1) || ']'),
           shape || coalesce('.' || names[place], '[]'),
           member
    FROM (
        SELECT * EXCLUDE (members), unnest(members) AS member, generate_subscripts(members, 1) AS place
        FROM (
            SELECT * EXCLUDE (item), json_keys(item) AS names,
                   json_extract(item, '$.*') || json_extract(item, '$[*]') AS members
            FROM walked
        )
    )
    WHERE names[place] IS NULL OR NOT list_contains(names[place + 1:], names[place])
)
SELECT *, CASE coalesce(json_type(item), 'INVALID')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
    ELSE lower(coalesce(json_type(item), 'INVALID'))
END AS json_type
FROM walked
