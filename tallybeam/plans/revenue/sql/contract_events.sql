WITH happenings (job, event_type, event_date, own_seconds, amount) AS (
    SELECT job, 'Contract Value', transaction_date, seconds, amount FROM timed_postings
    WHERE amount <> 0
      AND transaction_type IN ('Scheduled value', 'Aprvd schdl val chng', 'Pndng schd val chg 2',
          'Pndng schdl val chng')
    UNION ALL
    SELECT job, 'Percent Complete', transaction_date, seconds, 0 FROM timed_postings
    WHERE transaction_type = 'Percent complete'
    UNION ALL
    SELECT job, 'Work Billed', accounting_date, NULL, 0 FROM timed_postings WHERE transaction_type = 'Work billed'
    UNION ALL
    SELECT job, 'Size', new_date, NULL, size FROM governing_masters WHERE size <> 0
    UNION ALL
    SELECT job, 'Complete Date', actual_complete_date, NULL, 0 FROM governing_masters
    WHERE actual_complete_date IS NOT NULL
    UNION ALL
    SELECT job, if(job_type_number = '04', 'Little Rule 04', 'Little Rule non 04'),
           revised_comp_date + if(job_type_number = '04', 21, 14), NULL, 0
    FROM governing_masters
    WHERE revised_comp_date IS NOT NULL AND job_type_number IN ('01', '02', '04', '05', '06', '08', '10')
)
SELECT job, event_type, event_date,
       if(event_type IN ('Contract Value', 'Percent Complete'), own_seconds, created_seconds) AS seconds,
       sum(amount)::DECIMAL(28, 2) AS amount, cost_rate
FROM happenings JOIN governing_masters USING (job)
GROUP BY ALL
