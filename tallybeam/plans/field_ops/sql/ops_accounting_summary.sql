WITH summaries AS (
    SELECT entity_id AS job_id,
           json_amount(doc, 'total_estimates') AS total_estimates,
           json_amount(doc, 'total_job_cost') AS total_job_cost,
           json_amount(doc, 'labor_cost') AS labor_cost,
           json_amount(doc, 'subtrade_cost') AS subtrade_cost,
           json_amount(doc, 'actual_gross_profit_percentage')::DOUBLE / 100 AS actual_gp_share,
           json_amount(doc, 'estimate_gross_profit_percentage_after_woadjustment')::DOUBLE / 100 AS estimated_gp_share
    FROM latest_documents WHERE feed = 'accounting_summary'
)
SELECT s.*, (SELECT sum(i.tax)::DECIMAL(28, 2) FROM ops_invoices i WHERE i.job_id = s.job_id) AS tax, size_group
FROM summaries s
JOIN size_groups ON coalesce(total_estimates, 100001) > above AND coalesce(total_estimates, 100001) <= up_to
