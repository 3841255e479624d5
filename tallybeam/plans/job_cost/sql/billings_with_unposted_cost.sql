SELECT b.row_id, b.dbid, b.job, b.invoice, b.date_stamp, b.amount,
       count(p.invoice_id) AS unposted_lines, coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS unposted_cost
FROM job_cost_lines b
LEFT JOIN vendor_invoice_open_periods p ON p.job = b.job AND b.date_stamp BETWEEN p.open_from AND p.open_to
WHERE b.transaction_type = 'Work billed'
GROUP BY ALL
