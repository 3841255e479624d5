WITH valued AS (
    SELECT *, (sum(amount) OVER (PARTITION BY job, event_type = 'Size' ORDER BY event_date NULLS LAST))::DECIMAL(28, 2)
              AS contract_value
    FROM contract_events
)
SELECT job, event_date AS start_date, seconds, event_type,
       if(lead(true) OVER in_order, lead(event_date) OVER in_order - 1, DATE '9999-12-31') AS end_date,
       contract_value,
       (contract_value * cost_rate)::DECIMAL(38, 6) AS estimated_cost,
       if(event_type IN ('Size', 'Contract Value'), first(contract_value) OVER in_order, contract_value)
           AS opening_value,
       (opening_value * cost_rate)::DECIMAL(38, 6) AS opening_cost
FROM valued
WINDOW in_order AS (PARTITION BY job ORDER BY event_date NULLS LAST, seconds NULLS LAST, event_type)
