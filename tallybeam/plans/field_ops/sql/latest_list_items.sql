-- The elements of each list, from the newest deliveries in which that list is not empty.
WITH known (feed, list) AS (VALUES
    ('job_detail', 'customer.IndividualDetails.ContactsDetails'), ('job_dates', 'dates'),
    ('accounting_detail', 'invoices'), ('accounting_detail', 'payments'), ('accounting_detail', 'job_costings'),
    ('internal_participants', 'participants'), ('company_contacts', 'contacts'),
    ('external_participants', 'company_relations'), ('external_participants', 'individual_relations')
),
newest AS (
    SELECT list, entity_id, doc, json_extract(json_extract(doc, '$.' || list), '$[*]') AS elements
    FROM parsed_documents JOIN known USING (feed)
    WHERE len(elements) > 0
    QUALIFY modified = max(modified) OVER (PARTITION BY list, entity_id)
)
SELECT list, entity_id, doc, (generate_subscripts(elements, 1) - 1)::INTEGER AS place, unnest(elements) AS item
FROM newest
