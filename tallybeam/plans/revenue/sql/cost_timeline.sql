WITH costs (job, cost_source, start_date, seconds, event_type, amount) AS (
    SELECT job, 'job_cost', accounting_date, seconds, transaction_type, sum(amount)
    FROM timed_postings WHERE transaction_type IN ('AP cost', 'JC cost', 'PR cost') GROUP BY ALL
    UNION ALL
    SELECT job, 'unposted', accounting_date, 0, 'Unposted', sum(amount)
    FROM vendor_invoice_cost WHERE is_open GROUP BY job, accounting_date
)
SELECT job, cost_source, start_date, seconds, event_type,
       if(lead(true) OVER in_order, lead(start_date) OVER in_order - INTERVAL 1 MINUTE, TIMESTAMP '9999-12-31 23:59:59')
           AS end_at,
       amount::DECIMAL(28, 2) AS amount
FROM costs
WINDOW in_order AS (PARTITION BY job, cost_source ORDER BY start_date NULLS LAST, seconds NULLS LAST, event_type)
