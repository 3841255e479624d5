SELECT job, event_date AS start_date, seconds, event_type,
       if(lead(true) OVER so_far, lead(event_date) OVER so_far - INTERVAL 1 MINUTE, TIMESTAMP '9999-12-31 23:59:59')
           AS end_at,
       cost_rate,
       (coalesce(max(amount) FILTER (event_type = 'Size') OVER so_far, 0)
           + coalesce(sum(amount) FILTER (event_type <> 'Size') OVER so_far, 0))::DECIMAL(28, 2) AS contract_value,
       (contract_value * cost_rate)::DECIMAL(38, 6) AS estimated_cost
FROM contract_events
WINDOW so_far AS (PARTITION BY job ORDER BY event_date NULLS LAST, seconds NULLS LAST, event_type)
