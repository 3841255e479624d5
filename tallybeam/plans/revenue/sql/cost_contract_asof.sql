SELECT c.job, c.start_date AS accounting_date, c.seconds, c.event_type, c.cost_source, c.amount AS cost_amount,
       k.contract_value, k.estimated_cost, k.cost_rate
FROM cost_timeline c
LEFT JOIN contract_timeline k ON k.job = c.job AND k.start_date <= c.start_date AND c.start_date <= k.end_at
UNION ALL
SELECT k.job, k.start_date, k.seconds, k.event_type, c.cost_source, 0, k.contract_value, k.estimated_cost, k.cost_rate
FROM contract_timeline k
LEFT JOIN cost_timeline c ON c.job = k.job AND c.start_date <= k.start_date AND k.start_date <= c.end_at
