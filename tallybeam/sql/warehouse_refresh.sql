SELECT 'job_cost_lines' AS product, 'raw' AS layer, count(*) AS row_count FROM job_cost_lines
UNION ALL SELECT 'job_data', 'raw', count(*) FROM job_data
UNION ALL SELECT 'ops_job_detail', 'raw', count(*) FROM ops_job_detail
UNION ALL SELECT 'ops_accounting_summary', 'raw', count(*) FROM ops_accounting_summary
UNION ALL SELECT 'external_participants', 'raw', count(*) FROM external_participants
UNION ALL SELECT 'invoice_headers', 'raw', count(*) FROM invoice_headers
UNION ALL SELECT 'job_gl_metrics', 'raw', count(*) FROM job_gl_metrics
UNION ALL SELECT 'vendor_invoice_cost', 'raw', count(*) FROM vendor_invoice_cost
UNION ALL SELECT 'vendor_invoice_cost_last_sunday', 'raw', count(*) FROM vendor_invoice_cost_last_sunday
UNION ALL SELECT 'current_headcount', 'raw', count(*) FROM current_headcount
UNION ALL SELECT 'expense_allocations', 'raw', count(*) FROM expense_allocations
UNION ALL SELECT 'ledger_balances', 'raw', count(*) FROM ledger_balances
UNION ALL SELECT 'revenue_model', 'prepared', count(*) FROM revenue_model
UNION ALL SELECT 'job_data_all_companies', 'prepared', count(*) FROM job_data_all_companies
UNION ALL SELECT 'job_detail_prepared', 'prepared', count(*) FROM job_detail_prepared
UNION ALL SELECT 'invoice_amounts_all_companies', 'prepared', count(*) FROM invoice_amounts_all_companies
UNION ALL SELECT 'invoice_payments_all_companies', 'prepared', count(*) FROM invoice_payments_all_companies
UNION ALL SELECT 'invoice_headers_all_companies', 'prepared', count(*) FROM invoice_headers_all_companies
UNION ALL SELECT 'gl_job_cost_reconciliation', 'prepared', count(*) FROM gl_job_cost_reconciliation
