WITH invoices AS (
    SELECT *, json_extract(item, '$.InvoiceLineItems[*]') AS lines FROM latest_list_items WHERE list = 'invoices'
)
SELECT entity_id AS job_id, place AS invoice_index,
       json_id(item, 'InvoiceID') AS invoice_id,
       try_cast(left(json_text(item, 'DateAdded'), 10) AS DATE) AS date_added,
       try_cast(left(json_text(item, 'DateInvoiced'), 10) AS DATE) AS date_invoiced,
       (line_place - 1)::INTEGER AS line_index,
       json_id(line, 'InvoiceLineItemID') AS invoice_line_item_id,
       json_text(line, 'ItemDescription') AS item_description,
       try_cast(left(json_text(line, 'LineDate'), 10) AS DATE) AS line_date,
       json_amount(line, 'Rate') AS rate,
       json_amount(line, 'ExtendedAmount') AS extended_amount,
       json_amount(line, 'Overhead') AS overhead,
       json_amount(line, 'Profit') AS profit,
       json_text(line, 'Status') AS status
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_place FROM invoices)
