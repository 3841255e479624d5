-- Every version in the job master, with its reporting status and total contract.
SELECT *,
       CASE WHEN status IN ('Unstarted', 'Closed') THEN status
            WHEN coalesce(job_complete, '0') = '0' THEN 'WIP'
            ELSE 'Complete' END AS report_status,
       (if(revised_contract_amount = 0, size, revised_contract_amount)::DECIMAL(27, 2)
           + co_request_contract_changes)::DECIMAL(28, 2) AS total_contract
FROM job_master
