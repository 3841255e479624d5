SELECT entity_id AS company_id, json_flag(doc, 'is_active') AS is_active,
       json_text(info, 'Name') AS name, json_text(info, 'Type') AS company_type,
       json_id(info, 'FranchiseeID') AS franchisee_id,
       json_id(info, 'ParentCompanyID') AS parent_company_id,
       json_text(info, '$.Categories[0]') AS category, json_text(info, '$.MarketingCampaigns[0]') AS marketing_campaign,
       json_text(info, '$.ResponsibleRep.FirstName') || ' ' || json_text(info, '$.ResponsibleRep.LastName') AS rep_name,
       json_text(info, 'SalesStage') AS sales_stage
FROM (SELECT *, json_extract(doc, 'company_info') AS info FROM latest_documents WHERE feed = 'company_detail')
