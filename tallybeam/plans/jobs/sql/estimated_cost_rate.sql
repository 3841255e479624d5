WITH jobs AS (
    SELECT *, left(job, 2) AS job_year, right(left(job, 5), 2) AS job_type_number,
           daily_entry_control = 'Require Daily Entry' AS is_daily
    FROM job_versions WHERE active
),
hits AS (
    SELECT j.version_id, b.mapping, b.rate
    FROM jobs j
    JOIN cost_rate_bands b ON CASE b.mapping
        WHEN 'division' THEN b.division = j.cost_account_prefix AND job_year <= '23'
        WHEN 'general' THEN b.type_number = j.job_type_number AND total_contract BETWEEN lower_limit AND upper_limit
                            AND dbid IN ('ALDER', 'BIRCH') AND job_year >= '24'
        WHEN 'normal' THEN b.type_number = j.job_type_number AND total_contract BETWEEN lower_limit AND upper_limit
                           AND dbid = 'CEDAR'
        WHEN 'prevailing' THEN b.type_number = j.job_type_number AND dbid = 'CEDAR' AND is_daily
    END
    QUALIFY band_id = min(band_id) OVER (PARTITION BY j.version_id, b.mapping)
),
rates AS (
    SELECT version_id,
           max(rate) FILTER (mapping = 'division') AS division_rate,
           max(rate) FILTER (mapping = 'general') AS general_rate,
           max(rate) FILTER (mapping = 'normal') AS normal_rate,
           max(rate) FILTER (mapping = 'prevailing') AS prevailing_rate
    FROM hits GROUP BY version_id
)
SELECT version_id, dbid, job, job_type_number, total_contract, division_rate, general_rate, normal_rate,
       prevailing_rate,
       CASE WHEN estimated_cost_override > 0 THEN estimated_cost_override
            WHEN dbid = 'CEDAR' AND try_cast(job_year AS INTEGER) <= 23 THEN 0.4
            ELSE coalesce(division_rate, general_rate, if(is_daily, prevailing_rate, normal_rate))
       END::DECIMAL(9, 4) AS cost_rate
FROM jobs LEFT JOIN rates USING (version_id)
