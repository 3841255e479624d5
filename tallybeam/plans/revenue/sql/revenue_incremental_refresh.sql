SELECT job, count(*) OVER (PARTITION BY job) AS row_count, latest_date, contract_value, jtd_cost, jtd_revenue,
       jtd_billed, cost_overrun, to_complete
FROM revenue_model
QUALIFY is_latest = 1
