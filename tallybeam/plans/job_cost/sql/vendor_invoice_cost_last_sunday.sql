WITH on_sunday AS (SELECT * FROM ap_history WHERE TIMESTAMP '2025-10-12' BETWEEN valid_from AND valid_to)
SELECT d.invoice_id, d.dist_seq, h.vendor, h.invoice, h.description, h.invoice_date, h.accounting_date,
       d.job, d.cost_code, d.category, d.expense_account, d.amount, s.inserted_by
FROM on_sunday d
JOIN on_sunday h ON h.invoice_id = d.invoice_id AND h.record_kind = 'header'
JOIN on_sunday s ON s.invoice_id = d.invoice_id AND s.record_kind = 'scan'
WHERE d.record_kind = 'distribution' AND s.deleted = 0 AND s.inserted_in_ap = 0
