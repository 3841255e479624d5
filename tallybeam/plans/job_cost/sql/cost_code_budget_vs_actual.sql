WITH planned AS (
    SELECT job, cost_code, true AS listed, sum(estimate) AS planned_sum FROM cost_code_master GROUP BY ALL
),
posted AS (
    SELECT job, cost_code, sum(amount) AS posted_sum
    FROM job_cost_lines WHERE transaction_type IN ('AP cost', 'JC cost', 'PR cost') GROUP BY ALL
),
waiting AS (SELECT job, cost_code, sum(amount) AS waiting_sum FROM vendor_invoice_cost WHERE is_open GROUP BY ALL)
SELECT job, cost_code, listed IS NOT NULL AS is_budgeted,
       coalesce(planned_sum, 0)::DECIMAL(28, 2) AS budget,
       coalesce(posted_sum, 0)::DECIMAL(28, 2) AS posted_cost,
       coalesce(waiting_sum, 0)::DECIMAL(28, 2) AS unposted_cost,
       (budget - posted_cost - unposted_cost)::DECIMAL(28, 2) AS remaining
FROM planned FULL JOIN posted USING (job, cost_code) FULL JOIN waiting USING (job, cost_code)
WHERE job IS NOT NULL AND cost_code IS NOT NULL
