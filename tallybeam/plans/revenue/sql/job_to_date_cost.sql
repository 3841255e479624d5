SELECT * REPLACE (
           coalesce(nullif(contract_value, 0), last(contract_value) OVER whole_job, contract_value) AS contract_value,
           coalesce(nullif(estimated_cost, 0), last(estimated_cost) OVER whole_job, estimated_cost) AS estimated_cost,
           coalesce(nullif(cost_rate, 0), last(cost_rate) OVER whole_job, cost_rate)::DECIMAL(9, 4) AS cost_rate
       ),
       (sum(cost_amount) OVER (PARTITION BY job ORDER BY accounting_date NULLS LAST))::DECIMAL(28, 2) AS jtd_cost
FROM cost_contract_asof
WINDOW whole_job AS (
    PARTITION BY job ORDER BY accounting_date NULLS LAST, seconds NULLS LAST, event_type, cost_source NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
