SELECT dbid, job, date_trunc('month', accounting_date)::DATE AS month_start,
       coalesce(sum(amount) FILTER (transaction_type <> 'Work billed'), 0)::DECIMAL(28, 2) AS cost,
       coalesce(sum(amount) FILTER (transaction_type = 'Work billed'), 0)::DECIMAL(28, 2) AS billed,
       count(*) AS line_count
FROM job_cost_lines
WHERE transaction_type IN ('AP cost', 'JC cost', 'PR cost', 'Work billed')
GROUP BY ALL
