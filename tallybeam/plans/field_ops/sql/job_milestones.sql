WITH firsts AS (
    SELECT job_id, coalesce(process_point, '') AS point, min(milestone_date) AS day FROM ops_job_dates GROUP BY ALL
),
per_job AS (SELECT job_id, map_from_entries(list((point, day))) AS reached FROM firsts GROUP BY job_id)
SELECT DISTINCT job_id, job_number, job_type,
       reached['Date Received'] AS date_received,
       reached['Date Contacted'] AS date_contacted,
       reached['Date Inspected'] AS date_inspected,
       reached['Date Estimate Sent'] AS date_estimate_sent,
       reached['Date of Work Authorization'] AS date_of_work_authorization,
       reached['Date Estimate Approved'] AS date_estimate_approved,
       reached['Date Started'] AS date_started,
       reached['Date of Majority Completion'] AS date_of_majority_completion,
       reached['Date of COS'] AS date_of_cos,
       reached['Date Paid'] AS date_paid,
       reached['Date Closed'] AS date_closed,
       reached['Date Inventoried'] AS date_inventoried,
       reached['Date Target Completion'] AS date_target_completion,
       reached['Into Production Date'] AS into_production_date,
       reached['Date Invoiced'] AS date_invoiced,
       reached['Date of Loss'] AS date_of_loss,
       reached['Target Start Date'] AS target_start_date,
       (date_contacted - date_received)::INTEGER AS received_to_contacted,
       (date_inspected - date_received)::INTEGER AS received_to_inspected,
       (date_of_work_authorization - date_received)::INTEGER AS received_to_authorization,
       (date_estimate_approved - date_received)::INTEGER AS received_to_approved,
       (date_started - date_received)::INTEGER AS received_to_started,
       (date_of_majority_completion - date_received)::INTEGER AS received_to_majority,
       (date_of_cos - date_received)::INTEGER AS received_to_cos,
       (date_estimate_approved - date_of_work_authorization)::INTEGER AS authorization_to_approved,
       (date_of_majority_completion - date_started)::INTEGER AS started_to_majority,
       (date_invoiced - date_of_majority_completion)::INTEGER AS majority_to_invoiced,
       (date_closed - date_invoiced)::INTEGER AS invoiced_to_closed,
       (date_estimate_approved - date_of_cos)::INTEGER AS cos_to_approved,
       (date_estimate_approved - date_of_majority_completion)::INTEGER AS majority_to_approved,
       (date_estimate_sent - if(job_type = 'Emergency Services', date_of_majority_completion, date_received))::INTEGER
           AS estimate_lag,
       if(target_start_date < DATE '2025-10-15', 1, 0) AS past_start_flag
FROM per_job LEFT JOIN ops_job_detail USING (job_id)
