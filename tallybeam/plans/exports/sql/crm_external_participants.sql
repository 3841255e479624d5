WITH companies AS (
    SELECT *, json_text(item, 'RelationshipType') AS relation FROM latest_list_items WHERE list = 'company_relations'
),
people AS (
    SELECT *, json_text(item, 'RelationshipType') AS relation FROM latest_list_items WHERE list = 'individual_relations'
)
SELECT entity_id AS job_id, json_text(c.doc, 'bill_to_type') AS bill_to_type, relation AS relationship_type,
       json_text(c.item, 'RelationshipTypeName') AS relationship_type_name,
       json_id(c.item, '$.CompanyDetails.CompanyID') AS company_id,
       json_text(c.item, '$.CompanyDetails.CompanyName') AS company_name,
       json_text(c.item, '$.CompanyDetails.ContactsDetails.Address.City') AS company_city,
       json_text(c.item, '$.CompanyDetails.ContactsDetails.Email') AS company_email,
       json_id(p.item, '$.IndividualDetails.IndividualID') AS individual_id,
       json_text(p.item, '$.IndividualDetails.PersonName.FirstName') AS individual_first_name,
       json_text(p.item, '$.IndividualDetails.PersonName.LastName') AS individual_last_name,
       json_text(p.item, '$.IndividualDetails.ContactsDetails.Email') AS individual_email
FROM companies c JOIN people p USING (entity_id, place, relation)
