WITH stacked AS (
    SELECT job, 'invoice_headers' AS product FROM invoice_headers
    UNION ALL BY NAME
    SELECT job, 'invoice_amounts_all_companies' AS product, accounting_date, coalesce(amount, 0) AS billed
    FROM invoice_amounts_all_companies
    UNION ALL BY NAME
    SELECT job, 'invoice_payments_all_companies' AS product, accounting_date, coalesce(-amount, 0) AS received
    FROM invoice_payments_all_companies
    UNION ALL BY NAME
    SELECT job, 'job_cost_lines' AS product, accounting_date,
           if(transaction_type IN ('Scheduled value', 'Aprvd schdl val chng', 'Pndng schd val chg 2',
               'Pndng schdl val chng'), coalesce(amount, 0), 0) AS contract,
           if(transaction_type IN ('AP cost', 'JC cost', 'PR cost'), coalesce(amount, 0), 0) AS cost,
           if(transaction_type = 'Work billed', coalesce(amount, 0), 0) AS billed
    FROM job_cost_lines
    UNION ALL BY NAME
    SELECT job, 'job_gl_metrics' AS product, accounting_date,
           if(account::DOUBLE < 5000, 0, coalesce(balance, 0)) AS cost,
           if(account::DOUBLE < 5000, coalesce(-balance, 0), 0) AS billed
    FROM job_gl_metrics
    UNION ALL BY NAME
    SELECT job, 'revenue_model' AS product, accounting_date, is_latest * coalesce(contract_value, 0) AS contract,
           is_latest * coalesce(jtd_cost, 0) AS cost, is_latest * coalesce(jtd_billed, 0) AS billed
    FROM revenue_model
    UNION ALL BY NAME
    SELECT job, 'job_snapshot_last_sunday' AS product, coalesce(total_contract, 0) AS contract,
           coalesce(jtd_cost, 0) AS cost, coalesce(jtd_work_billed, 0) AS billed
    FROM job_snapshot_last_sunday
)
SELECT job, product, count(*) AS row_count, min(accounting_date) AS first_date, max(accounting_date) AS last_date,
       sum(contract)::DECIMAL(28, 2) AS contract, sum(cost)::DECIMAL(28, 2) AS cost,
       sum(billed)::DECIMAL(28, 2) AS billed, sum(received)::DECIMAL(28, 2) AS received
FROM stacked WHERE job IS NOT NULL GROUP BY job, product
