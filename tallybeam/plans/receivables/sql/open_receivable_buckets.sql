WITH movements AS (
    SELECT *, true AS is_bill FROM invoice_amounts_all_companies
    UNION ALL
    SELECT *, false FROM invoice_payments_all_companies
),
balances AS (
    SELECT dbid, unique_id,
           coalesce(sum(amount) FILTER (is_bill), 0)::DECIMAL(28, 2) AS billed,
           coalesce(sum(amount) FILTER (NOT is_bill), 0)::DECIMAL(28, 2) AS received,
           sum(amount)::DECIMAL(28, 2) AS balance,
           min(due_date) FILTER (is_bill) AS due_date
    FROM movements WHERE accounting_date IS NULL OR accounting_date <= DATE '2025-10-15'
    GROUP BY dbid, unique_id
)
SELECT *, (DATE '2025-10-15' - due_date)::INTEGER AS days_past_due,
       CASE WHEN days_past_due > 90 THEN '90+' WHEN days_past_due > 60 THEN '61-90' WHEN days_past_due > 30 THEN '31-60'
            WHEN days_past_due > 0 THEN '1-30' WHEN days_past_due <= 0 THEN 'current' END AS bucket
FROM balances WHERE balance <> 0
