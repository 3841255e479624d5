SELECT * FROM invoice_headers
UNION ALL BY NAME
SELECT DISTINCT i.dbid, i.unique_id, upper(i.customer_name) AS customer, i.bill_addr1 AS name,
       upper(i.record_id) AS invoice,
       i.job, i.bill_addr2 AS description, '99-83' AS cost_account_prefix, '99-83' AS gl_prefix,
       p.supervisor, p.estimator, p.coordinator, p.marketing
FROM keyed_books_invoices i
LEFT JOIN participants_pivot p ON p.job_number = i.job
