WITH keyed AS (
    SELECT version_id, dbid, job, job_type,
           if(job_type IN ('02', '04'), left(job, 2) || right(job, 5), 'n/a') AS job_matching
    FROM job_master WHERE active
),
counted AS (SELECT *, count(*) OVER (PARTITION BY job_matching) AS job_match_count FROM keyed)
SELECT *, if(job_type <> '02', 'n/a', if(job_match_count > 1, 'Converted', 'Not Converted')) AS rebuild_conversion
FROM counted
