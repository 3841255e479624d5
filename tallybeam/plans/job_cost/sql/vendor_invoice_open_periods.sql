SELECT s.version_id AS scan_version_id, h.version_id AS header_version_id, d.version_id AS distribution_version_id,
       greatest(s.valid_from, h.valid_from, d.valid_from) AS open_from,
       least(s.valid_to, h.valid_to, d.valid_to) AS open_to,
       d.invoice_id, d.dist_seq, h.vendor, h.invoice, h.description, h.invoice_date, h.accounting_date,
       d.job, d.cost_code, d.category, d.expense_account, d.amount, s.inserted_by
FROM ap_history d
JOIN ap_history h ON h.invoice_id = d.invoice_id AND h.record_kind = 'header'
JOIN ap_history s ON s.invoice_id = d.invoice_id AND s.record_kind = 'scan'
WHERE d.record_kind = 'distribution' AND s.deleted = 0 AND s.inserted_in_ap = 0 AND open_from <= open_to
