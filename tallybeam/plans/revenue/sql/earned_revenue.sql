-- Shares are kept as fractions of whole numbers, so that thresholds and rounding are exact.
WITH looked_up AS (
    SELECT t.*, p.percent_override, coalesce(b.running_billed, 0) AS jtd_billed,
           m.actual_complete_date <= t.accounting_date AS is_closed_out,
           t.accounting_date - m.revised_comp_date AS days_overdue,
           m.job_type_number IN ('01', '02', '05', '06', '08', '10') AS is_short_job,
           sign(t.estimated_cost) * (t.jtd_cost * 100)::HUGEINT * 10000 AS spent,
           if(t.estimated_cost = 0, 1, (abs(t.estimated_cost) * 1000000)::HUGEINT) AS estimate
    FROM job_to_date_cost t
    JOIN governing_masters m ON m.job = t.job
    LEFT JOIN percent_override_timeline p
           ON p.job = t.job AND p.start_date <= t.accounting_date AND t.accounting_date <= p.end_at
    LEFT JOIN billed_timeline b ON b.job = t.job AND b.start_date <= t.accounting_date AND t.accounting_date <= b.end_at
    WHERE NOT ends_with(m.description, 'VOID') AND NOT ends_with(m.description, 'JNS')
),
judged AS (
    SELECT *, CASE WHEN is_closed_out THEN [1, 1]
                   WHEN percent_override > 0 THEN [(least(percent_override, 1) * 100)::HUGEINT, 100]
                   WHEN (is_short_job AND days_overdue >= 14)
                     OR (days_overdue >= 21 AND 100 * spent >= 85 * estimate)
                     OR jtd_cost >= estimated_cost THEN [1, 1]
                   ELSE [spent, estimate] END AS done,
           done[1] * (contract_value * 100)::HUGEINT AS earned
    FROM looked_up
)
SELECT job, accounting_date, seconds, event_type, cost_source, cost_amount, contract_value, estimated_cost, jtd_cost,
       percent_override,
       if(is_closed_out OR jtd_cost >= estimated_cost, 1, spent / estimate) AS percent_actual,
       done[1] / done[2] AS percent_complete,
       ((sign(earned) * ((2 * abs(earned) + done[2]) // (2 * done[2])))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)
           AS jtd_revenue,
       jtd_billed
FROM judged
