WITH behind AS (
    SELECT r.job, action_number, entered_at, operator_stamp
    FROM revenue_model r JOIN timed_postings p
      ON p.job = r.job AND p.accounting_date = r.accounting_date AND p.transaction_type = r.event_type
     AND p.seconds IS NOT DISTINCT FROM r.seconds
    WHERE r.event_type IN ('AP cost', 'JC cost', 'PR cost')
    UNION ALL
    SELECT r.job, action_number, entered_at, operator_stamp
    FROM revenue_model r JOIN timed_postings p
      ON p.job = r.job AND p.transaction_date = r.accounting_date AND p.seconds IS NOT DISTINCT FROM r.seconds
    WHERE (r.event_type = 'Percent Complete' AND transaction_type = 'Percent complete')
       OR (r.event_type = 'Contract Value' AND amount <> 0 AND transaction_type IN
           ('Scheduled value', 'Aprvd schdl val chng', 'Pndng schd val chg 2', 'Pndng schdl val chng'))
    UNION ALL
    SELECT r.job, action_number, entered_at, operator_stamp
    FROM revenue_model r JOIN timed_postings p ON p.job = r.job AND p.accounting_date = r.accounting_date
    WHERE r.event_type = 'Work Billed' AND transaction_type = 'Work billed'
    UNION ALL
    SELECT r.job, action_number, entered_at, operator_stamp
    FROM revenue_model r JOIN timed_postings p ON p.job = r.job
    WHERE r.event_type IN ('Complete Date', 'Little Rule 04', 'Little Rule non 04')
),
counted AS (SELECT *, count(*) AS lines FROM behind GROUP BY ALL),
overrides AS (SELECT DISTINCT job, accounting_date, percent_override FROM earned_revenue)
SELECT job, action_number, accounting_date, event_type, cost_source,
       if(event_type = 'Size', date_trunc('second', m.date_stamp), c.entered_at) AS entered_at, operator_stamp,
       coalesce(lines, 0) AS posting_count,
       CASE WHEN actual_complete_date <= accounting_date THEN 'completed'
            WHEN percent_override > 0 THEN 'override'
            WHEN revised_comp_date + 14 <= accounting_date
                 AND job_type_number IN ('01', '02', '05', '06', '08', '10') THEN '14 days'
            WHEN revised_comp_date + 21 <= accounting_date AND estimated_cost <> 0
                 AND sign(estimated_cost) * 20 * r.jtd_cost >= 17 * abs(estimated_cost) THEN '21 days'
            WHEN r.jtd_cost >= estimated_cost THEN 'cost reached' ELSE 'ratio' END AS deciding_rule,
       if(revised_comp_date + 14 <= accounting_date, 1, 0) AS past_14_days,
       if(revised_comp_date + 21 <= accounting_date, 1, 0) AS past_21_days,
       percent_complete, jtd_revenue, incremental_revenue
FROM revenue_model r
JOIN governing_masters m USING (job)
JOIN overrides USING (job, accounting_date)
LEFT JOIN counted c USING (job, action_number)
