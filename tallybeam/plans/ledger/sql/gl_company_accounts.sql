SELECT account, division, gl_account, min(accounting_date) AS first_posting, max(accounting_date) AS last_posting,
       count(*) AS line_count, (coalesce(sum(debit), 0) + coalesce(sum(credit), 0))::DECIMAL(28, 2) AS balance
FROM gl_company_lines
WHERE account IS NOT NULL
GROUP BY ALL
