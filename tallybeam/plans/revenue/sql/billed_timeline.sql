SELECT row_id, job, accounting_date AS start_date,
       if(lead(true) OVER by_row, lead(accounting_date) OVER by_row - INTERVAL 1 MINUTE,
           TIMESTAMP '9999-12-31 23:59:59')
           AS end_at,
       (sum(amount) OVER by_entry)::DECIMAL(28, 2) AS running_billed,
       entered_at, operator_stamp
FROM timed_postings
WHERE transaction_type = 'Work billed'
WINDOW by_entry AS (PARTITION BY job ORDER BY accounting_date NULLS LAST, date_stamp NULLS LAST, time_stamp NULLS LAST),
       by_row AS (
           PARTITION BY job ORDER BY accounting_date NULLS LAST, date_stamp NULLS LAST, time_stamp NULLS LAST, row_id
       )
