SELECT week::DATE AS sunday, dbid, report_status, count(*) AS job_count,
       coalesce(sum(v.total_contract), 0)::DECIMAL(28, 2) AS total_contract,
       coalesce(sum(v.jtd_cost), 0)::DECIMAL(28, 2) AS jtd_cost,
       coalesce(sum(v.jtd_work_billed), 0)::DECIMAL(28, 2) AS jtd_work_billed,
       (coalesce(sum(v.total_contract), 0) - coalesce(sum(v.jtd_work_billed), 0))::DECIMAL(28, 2) AS backlog
FROM generate_series(TIMESTAMP '2020-01-05', TIMESTAMP '2025-10-12', INTERVAL 7 DAY) weeks (week)
JOIN job_versions v ON week BETWEEN valid_from AND valid_to
GROUP BY week, dbid, report_status
