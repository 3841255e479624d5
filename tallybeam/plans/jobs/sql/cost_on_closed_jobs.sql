WITH at_entry AS (
    SELECT p.dbid, p.job, p.date_stamp, p.amount, v.status, v.valid_to
    FROM job_cost_lines p
    JOIN job_master v ON v.dbid = p.dbid AND v.job = p.job AND v.valid_from <= p.date_stamp
    WHERE p.transaction_type IN ('AP cost', 'JC cost', 'PR cost')
    QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY v.valid_from DESC, v.version_id DESC) = 1
)
SELECT dbid, job, min(date_stamp) AS first_entered, max(date_stamp) AS last_entered, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM at_entry
WHERE status = 'Closed' AND date_stamp <= valid_to
GROUP BY dbid, job
