WITH kept AS (
    SELECT entity_id, doc, json_extract(doc, '$.job_info') AS info,
           json_extract(doc, '$.loss_contact_info.Address') AS site,
           json_extract(doc, '$.job_referral_details.SourceIndividual.PersonName') AS referrer
    FROM parsed_documents
    WHERE feed = 'job_detail'
    QUALIFY modified = max(modified) OVER (PARTITION BY entity_id)
        AND entity_id = max(entity_id) OVER (PARTITION BY json_text(doc, '$.job_info.JobNumber'))
)
SELECT entity_id AS job_id, json_text(info, 'JobNumber') AS job_number, json_text(info, 'JobName') AS job_name,
       json_id(info, 'AssociatedJobID') AS associated_job_id,
       json_text(info, 'Division') AS job_type, json_text(info, 'Status') AS status,
       json_text(info, 'ProviderReasonForClosing') AS close_reason,
       try_cast(left(json_text(info, 'DateAdded'), 10) AS DATE) AS date_added,
       coalesce(try_cast(left(json_text(info, 'DateLastUpdate'), 10) AS DATE), date_added) AS last_update,
       json_id(doc, '$.franchisee_info.FranchiseeID') AS franchisee_id,
       json_id(info, 'LocationID') AS location_id,
       json_text(doc, '$.policy_claim_information.ClaimNumber') AS claim_number,
       json_text(doc, '$.policy_claim_information.LossType') AS loss_type,
       json_text(doc, '$.policy_claim_information.ProviderLossCategory') AS provider_loss_category,
       json_text(doc, '$.job_referral_details.ReferralCategory') AS referral_category,
       json_text(referrer, 'FirstName') || ' ' || json_text(referrer, 'LastName') AS referred_by,
       json_text(site, 'AddressLine1') || ', ' || json_text(site, 'City') || ', '
           || json_text(site, 'StateProvince') || ', ' || json_text(site, 'PostalCode') AS loss_address,
       '99-' || right(job_number, 5)[:2] AS division, right(job_number[:5], 2) AS job_type_number,
       c.first_name, c.last_name, c.city
FROM kept LEFT JOIN ops_job_customers c ON c.job_id = entity_id
