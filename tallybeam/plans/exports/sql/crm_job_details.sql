WITH jobs AS (
    SELECT *, json_extract(doc, 'job_info') AS info, json_extract(doc, 'policy_claim_information') AS claim,
           json_extract(doc, 'loss_contact_info') AS site
    FROM latest_documents WHERE feed = 'job_detail'
)
SELECT entity_id AS job_id, json_text(info, 'JobNumber') AS job_number, json_text(info, 'JobName') AS job_name,
       json_id(info, 'AssociatedJobID') AS associated_job_id,
       json_text(info, 'Status') AS status, json_text(info, 'Division') AS division,
       try_cast(left(json_text(info, 'DateAdded'), 10) AS DATE) AS date_added,
       try_cast(left(json_text(info, 'DateLastUpdate'), 10) AS DATE) AS date_last_update,
       json_amount(info, 'JobCompletionPercentage') AS job_completion_percentage,
       json_id(info, 'LocationID') AS location_id,
       json_text(info, 'LossDescription') AS loss_description,
       json_text(info, 'PolicyHolderType') AS policy_holder_type,
       json_text(info, 'ProviderCatastropheName') AS provider_catastrophe_name,
       json_text(info, 'ProviderReasonForClosing') AS provider_reason_for_closing,
       json_id(doc, '$.franchisee_info.FranchiseeID') AS franchisee_id,
       json_text(doc, '$.franchisee_info.Name') AS franchisee_name,
       try_cast(left(json_text(doc, '$.claim_info.DateOfLoss'), 10) AS DATE) AS date_of_loss,
       json_amount(doc, '$.claim_info.PolicyLimits.DwellingAmount') AS dwelling_amount,
       json_text(claim, 'ClaimNumber') AS claim_number, json_text(claim, 'LossType') AS loss_type,
       json_text(claim, 'ProviderLossCategory') AS provider_loss_category,
       json_text(claim, 'ReportedBy') AS reported_by,
       json_text(doc, '$.job_referral_details.ReferralCategory') AS referral_category,
       json_text(doc, '$.job_referral_details.SourceMarketingCampaign.CampaignName') AS campaign_name,
       json_text(site, '$.Address.AddressLine1') AS site_address_line1, json_text(site, '$.Address.City') AS site_city,
       json_text(site, '$.Address.PostalCode') AS site_postal_code, json_text(site, '$.MainPhone.Number') AS site_phone
FROM jobs
