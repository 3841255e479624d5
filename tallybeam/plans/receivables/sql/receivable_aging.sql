WITH combinations AS (
    SELECT t.customer, c.name, c.telephone, t.job, m.description, t.due_date, t.transaction_type AS kind,
           t.amount, t.accounting_date,
           min(t.invoice) OVER (
               PARTITION BY t.customer, c.name, c.telephone, t.job, m.description, t.due_date, t.status_type,
                            t.status_date, t.sequence_no, t.accounting_date, a.invoice_date, t.transaction_type
           ) AS invoice
    FROM ar_txn t
    JOIN ar_customer c ON NOT c.deleted AND c.customer = t.customer
    JOIN job_master m ON m.active AND m.job = t.job
    JOIN ar_activity a ON NOT a.deleted AND a.customer = t.customer AND a.activity_type = t.transaction_type
         AND a.status_type = t.status_type AND a.status_date = t.status_date AND a.status_seq = t.status_seq
    WHERE NOT t.deleted AND t.customer <> ''
      AND t.transaction_type NOT IN ('Invoice', 'Stored materials', 'NSF bank charge', 'Finance charge')
),
totals AS (
    SELECT customer, name, telephone, invoice, job, description, due_date,
           (sum(amount) FILTER (kind = 'Issued invoice'))::DECIMAL(28, 2) AS issued_amount,
           (sum(amount) FILTER (kind = 'Cash receipt'))::DECIMAL(28, 2) AS receipt_amount,
           (sum(amount) FILTER (kind = 'Cash recpt adjustmnt'))::DECIMAL(28, 2) AS receipt_adj_amount,
           (sum(amount) FILTER (kind = 'Invoice adjustment'))::DECIMAL(28, 2) AS invoice_adj_amount,
           max(accounting_date) FILTER (kind = 'Issued invoice') AS issued_date,
           max(accounting_date) FILTER (kind = 'Cash receipt') AS receipt_date,
           max(accounting_date) FILTER (kind = 'Cash recpt adjustmnt') AS receipt_adj_date,
           max(accounting_date) FILTER (kind = 'Invoice adjustment') AS invoice_adj_date
    FROM combinations GROUP BY ALL
)
SELECT own.* EXCLUDE (issued_date, receipt_date, receipt_adj_date, invoice_adj_date),
       peer.issued_date, peer.receipt_date, peer.receipt_adj_date, peer.invoice_adj_date
FROM totals own
LEFT JOIN totals peer ON peer.customer = own.customer AND peer.invoice = own.invoice
