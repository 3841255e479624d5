WITH contacts AS (
    SELECT *, list_transform(
               [json_text(doc, '$.customer.IndividualDetails.PersonName.FirstName'),
                json_text(doc, '$.customer.IndividualDetails.PersonName.LastName')],
               lambda name: array_to_string(list_transform(
                   regexp_extract_all(lower(name), '(?s)(?:[^\s[:punct:]]|[''`=])+|.'),
                   lambda word: upper(word[1]) || word[2:]
               ), '')
           ) AS names
    FROM latest_list_items WHERE list = 'customer.IndividualDetails.ContactsDetails'
)
SELECT DISTINCT entity_id AS job_id,
       coalesce(try_cast(left(json_text(doc, '$.job_info.DateLastUpdate'), 10) AS DATE),
                try_cast(left(json_text(doc, '$.job_info.DateAdded'), 10) AS DATE)) AS last_update,
       json_id(doc, '$.customer.IndividualDetails.IndividualID') AS individual_id,
       names[1] AS first_name, names[2] AS last_name,
       json_text(item, '$.Address.AddressLine1') AS address_line1,
       json_text(item, '$.Address.AddressLine2') AS address_line2,
       json_text(item, '$.Address.City') AS city, json_text(item, '$.Address.StateProvince') AS state_province
FROM contacts
