-- The small company's invoices with their job and invoice key.
SELECT 'ELM' AS dbid, upper(concat(i.customer_name, i.record_id, c.name, 'ELM')) AS unique_id, c.name AS job, i.*
FROM (SELECT record_id, books_invoice.* FROM app_records WHERE kind = 'books_invoice') i
LEFT JOIN (SELECT books_customer.* FROM app_records WHERE kind = 'books_customer') c ON c.full_name = i.customer_name
