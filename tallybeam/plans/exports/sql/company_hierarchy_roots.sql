WITH RECURSIVE parents AS (SELECT company_id, max(parent_company_id) AS parent FROM crm_companies GROUP BY company_id),
descent (company_id, root_id, depth) AS (
    SELECT company_id, company_id, 0 FROM parents
    WHERE parent IS NULL OR parent = company_id OR parent NOT IN (SELECT company_id FROM parents)
    UNION ALL
    SELECT child.company_id, root_id, depth + 1
    FROM descent JOIN parents child ON child.parent = descent.company_id AND child.parent <> child.company_id
)
SELECT company_id, root_id, depth, root_id IS NULL AS in_loop FROM parents LEFT JOIN descent USING (company_id)
