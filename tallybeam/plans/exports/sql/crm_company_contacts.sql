SELECT entity_id AS company_id, json_id(item, 'ContactID') AS contact_id,
       json_text(item, '$.Address.AddressLine1') AS address_line1,
       json_text(item, '$.Address.AddressLine2') AS address_line2,
       json_text(item, '$.Address.City') AS city, json_text(item, '$.Address.StateProvince') AS state_province,
       json_text(item, '$.Address.PostalCode') AS postal_code,
       json_text(item, '$.BillingAddress.AddressLine1') AS billing_address_line1,
       json_text(item, '$.BillingAddress.City') AS billing_city,
       json_text(item, '$.BillingAddress.PostalCode') AS billing_postal_code,
       json_text(item, '$.MailingAddress.AddressLine1') AS mailing_address_line1,
       json_text(item, '$.MailingAddress.City') AS mailing_city,
       json_text(item, '$.MailingAddress.PostalCode') AS mailing_postal_code,
       json_text(item, 'CorrespondenceEmail') AS correspondence_email, json_text(item, '$.MainPhone.Number') AS phone,
       json_text(item, '$.MainPhone.Extension') AS phone_extension, json_text(item, 'Website') AS website
FROM latest_list_items WHERE list = 'contacts'
