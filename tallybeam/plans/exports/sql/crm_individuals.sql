SELECT entity_id AS individual_id, json_flag(doc, 'is_active') AS is_active,
       json_text(info, '$.Name.FirstName') AS first_name, json_text(info, '$.Name.LastName') AS last_name,
       json_id(info, 'CompanyID') AS company_id,
       json_text(info, 'ContactType') AS contact_type, json_text(info, 'JobTitle') AS job_title,
       json_amount(info, 'PotentialReferralRevenue') AS potential_referral_revenue,
       json_text(info, '$.ResponsibleRep.FirstName') AS rep_first_name,
       json_text(info, '$.ResponsibleRep.LastName') AS rep_last_name,
       json_text(info, 'SalesStage') AS sales_stage
FROM (
    SELECT *, json_extract(doc, 'individual_detail_info') AS info FROM latest_documents WHERE feed = 'individual_detail'
)
