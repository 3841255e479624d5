WITH documents AS (
    SELECT record_id, try_cast(books_invoice.linked_txn AS JSON) AS doc FROM app_records WHERE kind = 'books_invoice'
),
lists AS (SELECT record_id, if(json_type(doc) = 'OBJECT', [doc], json_extract(doc, '$[*]')) AS links FROM documents),
elements AS (SELECT record_id, generate_subscripts(links, 1) - 1 AS place, unnest(links) AS link FROM lists)
SELECT record_id, place::INTEGER AS txn_index, json_text(link, 'TxnID') AS txn_id,
       json_text(link, 'RefNumber') AS ref_number,
       try_cast(left(json_text(link, 'TxnDate'), 10) AS DATE) AS txn_date,
       json_amount(link, 'Amount') AS amount
FROM elements
WHERE json_text(link, 'TxnType') = 'ReceivePayment'
