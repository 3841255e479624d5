SELECT job, count(DISTINCT vendor) AS vendor_count, string_agg(DISTINCT vendor, ',' ORDER BY vendor) AS vendor_list
FROM job_cost_lines
WHERE job IS NOT NULL AND vendor IS NOT NULL
GROUP BY job
