WITH RECURSIVE pointers AS (
    SELECT job_id, associated_job_id FROM ops_job_detail WHERE associated_job_id IN (SELECT job_id FROM ops_job_detail)
),
links (one, other) AS (SELECT * FROM pointers UNION SELECT associated_job_id, job_id FROM pointers),
reach (job_id, member) AS (
    SELECT job_id, job_id FROM ops_job_detail
    UNION
    SELECT job_id, other FROM reach JOIN links ON one = member
)
SELECT job_id, min(member) AS family_id, count(DISTINCT member) AS family_size FROM reach GROUP BY job_id
