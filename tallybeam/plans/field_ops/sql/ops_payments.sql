SELECT entity_id AS job_id, place AS payment_index,
       json_id(item, 'PaymentID') AS payment_id,
       json_id(item, 'InvoiceID') AS invoice_id,
       json_amount(item, 'Amount') AS amount,
       json_amount(item, 'DiscountAmount') AS discount_amount,
       try_cast(left(json_text(item, 'DatePaid'), 10) AS DATE) AS date_paid,
       json_text(item, 'Mode') AS mode, json_text(item, 'Memo') AS memo, json_text(item, 'Status') AS status
FROM latest_list_items WHERE list = 'payments'
