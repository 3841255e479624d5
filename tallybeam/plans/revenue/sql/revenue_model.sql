WITH numbered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY job ORDER BY accounting_date, seconds NULLS LAST, event_type, cost_source NULLS LAST
              ) AS action_number
    FROM earned_revenue WHERE accounting_date <= DATE '2025-10-15'
),
per_job AS (SELECT job, count(*) AS entries, bool_or(event_type = 'Size') AS is_sized FROM numbered GROUP BY job)
SELECT e.job, e.accounting_date, e.seconds, e.event_type, e.cost_source, e.action_number, e.cost_amount,
       e.contract_value, e.estimated_cost, e.jtd_cost, e.percent_complete, e.jtd_revenue, e.jtd_billed,
       (e.jtd_revenue - if(e.action_number = 1, 0, previous.jtd_revenue))::DECIMAL(28, 2) AS incremental_revenue,
       (e.jtd_cost - if(e.action_number = 1, 0, previous.jtd_cost))::DECIMAL(28, 2) AS incremental_cost,
       (e.jtd_billed - if(e.action_number = 1, 0, previous.jtd_billed))::DECIMAL(28, 2) AS incremental_billed,
       latest.accounting_date AS latest_date,
       latest.percent_complete AS latest_percent,
       if(4 * latest.jtd_cost > 5 * latest.estimated_cost, 1, 0) AS cost_overrun,
       if(latest_percent >= 0.65 AND latest_percent <= 0.99 AND DATE '2025-10-15' - latest_date > 60, 1, 0)
           AS to_complete,
       is_sized::INTEGER AS has_size,
       (e.action_number = entries)::INTEGER AS is_latest
FROM numbered e
JOIN per_job ON per_job.job = e.job
JOIN numbered latest ON latest.job = per_job.job AND latest.action_number = entries
LEFT JOIN numbered previous ON previous.job = e.job AND previous.action_number = e.action_number - 1
