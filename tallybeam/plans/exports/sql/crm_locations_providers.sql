SELECT feed, entity_id,
       if(is_provider, entity_id, json_id(doc, 'provider_id')) AS provider_id,
       json_text(doc, 'name') AS name,
       if(is_provider, json_flag(doc, 'is_active'), NULL) AS is_active,
       if(is_provider, json_text(doc, 'primary_email'), json_text(doc, '$.primary_contact.Email')) AS email,
       if(is_provider, NULL, json_text(doc, '$.main_phone.Number')) AS phone,
       json_text(doc, '$.address.AddressLine1') AS address_line1,
       json_text(doc, '$.address.AddressLine2') AS address_line2,
       json_text(doc, '$.address.City') AS city, json_text(doc, '$.address.StateProvince') AS state_province,
       json_text(doc, '$.address.PostalCode') AS postal_code
FROM (SELECT *, feed = 'provider_detail' AS is_provider FROM latest_documents)
WHERE feed IN ('location_detail', 'provider_detail')
