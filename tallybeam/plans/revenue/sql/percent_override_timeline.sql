SELECT row_id, job, transaction_date AS start_date,
       if(lead(true) OVER by_row, lead(transaction_date) OVER by_row - INTERVAL 1 MINUTE,
           TIMESTAMP '9999-12-31 23:59:59')
           AS end_at,
       amount AS percent_override, entered_at, operator_stamp
FROM timed_postings
WHERE transaction_type = 'Percent complete'
WINDOW by_row AS (
    PARTITION BY job ORDER BY transaction_date NULLS LAST, date_stamp NULLS LAST, time_stamp NULLS LAST, row_id
)
