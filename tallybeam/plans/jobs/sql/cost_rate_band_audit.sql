WITH bands AS (
    SELECT mapping, if(mapping = 'division', division, type_number) AS lookup_key, band_id, rate,
           if(mapping IN ('general', 'normal'), lower_limit, NULL) AS low,
           if(mapping IN ('general', 'normal'), upper_limit, NULL) AS high
    FROM cost_rate_bands
    WHERE mapping IN ('division', 'prevailing') OR (mapping IN ('general', 'normal') AND lower_limit <= upper_limit)
),
jobs AS (
    SELECT mapping, if(mapping = 'division', cost_account_prefix, right(left(job, 5), 2)) AS lookup_key, total_contract
    FROM job_versions, (VALUES ('division'), ('general'), ('normal'), ('prevailing')) AS sheets (mapping)
    WHERE active AND total_contract IS NOT NULL AND CASE mapping
        WHEN 'division' THEN left(job, 2) <= '23'
        WHEN 'general' THEN dbid IN ('ALDER', 'BIRCH') AND left(job, 2) >= '24'
        WHEN 'normal' THEN dbid = 'CEDAR'
        ELSE dbid = 'CEDAR' AND daily_entry_control = 'Require Daily Entry'
    END
),
starts AS (
    SELECT mapping, lookup_key, unnest([NULL, low, high + 0.01])::DECIMAL(28, 2) AS from_amount FROM bands
    UNION
    SELECT mapping, lookup_key, NULL FROM jobs
),
ranges AS (
    SELECT *, (lead(from_amount) OVER rising - 0.01)::DECIMAL(28, 2) AS to_amount
    FROM starts WHERE lookup_key IS NOT NULL
    WINDOW rising AS (PARTITION BY mapping, lookup_key ORDER BY from_amount NULLS FIRST)
),
covered AS (
    SELECT r.*, count(b.band_id) AS band_count,
           CASE count(b.band_id) WHEN 0 THEN 'gap' WHEN 1 THEN 'covered' ELSE 'overlap' END AS finding,
           min(b.band_id) AS band_id, arg_min_null(b.rate, b.band_id) AS rate
    FROM ranges r
    LEFT JOIN bands b ON b.mapping = r.mapping AND b.lookup_key = r.lookup_key
                     AND (low IS NULL OR from_amount BETWEEN low AND high)
    GROUP BY ALL
)
SELECT r.*, count(total_contract) AS job_count, coalesce(sum(total_contract), 0)::DECIMAL(28, 2) AS contract_total
FROM covered r
LEFT JOIN jobs j ON j.mapping = r.mapping AND j.lookup_key = r.lookup_key
                AND (total_contract BETWEEN from_amount AND to_amount) IS NOT FALSE
GROUP BY ALL
