WITH month_ends AS (
    SELECT job, date_trunc('month', accounting_date)::DATE AS month_start, contract_value, jtd_cost, jtd_revenue,
           jtd_billed
    FROM revenue_model
    QUALIFY action_number = max(action_number) OVER (PARTITION BY job, month_start)
)
SELECT *,
       (jtd_revenue - lag(jtd_revenue, 1, 0) OVER (PARTITION BY job ORDER BY month_start))::DECIMAL(28, 2)
           AS month_revenue,
       if(jtd_billed < jtd_revenue, 0, jtd_billed - jtd_revenue)::DECIMAL(28, 2) AS overbilled,
       if(jtd_revenue < jtd_billed, 0, jtd_revenue - jtd_billed)::DECIMAL(28, 2) AS underbilled
FROM month_ends
