WITH bookings AS (
    SELECT job, date_trunc('month', accounting_date)::DATE AS month_start, sum(amount) AS booked
    FROM recognised_revenue_by_source
    WHERE accounting_date <= DATE '2025-10-15' AND job IN (SELECT job FROM over_under_billing)
    GROUP BY ALL
),
months AS (
    SELECT *, (SELECT sum(booked) FROM bookings b WHERE b.job = m.job AND b.month_start <= m.month_start) AS booked
    FROM (SELECT job, month_start FROM bookings UNION SELECT job, month_start FROM over_under_billing) m
)
SELECT m.job, m.month_start,
       if(e.job IS NULL, 0, e.jtd_revenue) AS jtd_earned,
       coalesce(booked, 0)::DECIMAL(28, 2) AS jtd_booked,
       (jtd_earned - jtd_booked)::DECIMAL(28, 2) AS accrual
FROM months m
ASOF LEFT JOIN over_under_billing e ON e.job = m.job AND e.month_start <= m.month_start
