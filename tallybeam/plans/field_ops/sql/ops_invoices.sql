SELECT entity_id AS job_id, place AS invoice_index,
       json_id(item, 'InvoiceID') AS invoice_id,
       json_amount(item, 'Amount') AS amount,
       json_amount(item, 'Tax') AS tax,
       json_amount(item, 'InvoiceBalance') AS invoice_balance,
       try_cast(left(json_text(item, 'DateAdded'), 10) AS DATE) AS date_added,
       try_cast(left(json_text(item, 'DateInvoiced'), 10) AS DATE) AS date_invoiced,
       try_cast(left(json_text(item, 'DateLastUpdate'), 10) AS DATE) AS date_last_update
FROM latest_list_items WHERE list = 'invoices'
