SELECT dbid, unique_id, customer, invoice, job, transaction_type, amount, accounting_date, due_date, status_date
FROM keyed_ar_txn WHERE transaction_type IN ('Issued invoice', 'Invoice adjustment', 'Invoice')
UNION ALL
SELECT dbid, unique_id, customer_name, record_id, job, template_name, subtotal, txn_date, due_date, ship_date
FROM keyed_books_invoices
