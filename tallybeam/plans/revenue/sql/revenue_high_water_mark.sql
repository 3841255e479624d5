WITH peaks AS (
    SELECT job, action_number, accounting_date, event_type, jtd_revenue,
           max(jtd_revenue) OVER (PARTITION BY job ORDER BY action_number) AS peak_revenue
    FROM revenue_model
),
marked AS (
    SELECT *,
           if(peak_revenue IS NULL, NULL, first_value(action_number) OVER under_one_peak) AS peak_action_number,
           if(peak_revenue IS NULL, NULL, first_value(accounting_date) OVER under_one_peak) AS peak_date,
           (peak_revenue - jtd_revenue)::DECIMAL(28, 2) AS shortfall,
           lag(peak_revenue - jtd_revenue IGNORE NULLS) OVER (PARTITION BY job ORDER BY action_number) AS earlier
    FROM peaks
    WINDOW under_one_peak AS (PARTITION BY job, peak_revenue ORDER BY action_number)
)
SELECT * EXCLUDE (earlier),
       if(shortfall > 0, count(*) FILTER (shortfall > 0 AND earlier = 0) OVER so_far, NULL) AS fall_number
FROM marked
WINDOW so_far AS (PARTITION BY job ORDER BY action_number)
