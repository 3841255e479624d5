SELECT job_number, employee_type, date_worked - (isodow(date_worked) - 1)::INTEGER AS week_start,
       coalesce(sum(hours), 0)::DECIMAL(28, 2) AS hours, coalesce(sum(wages), 0)::DECIMAL(28, 2) AS wages,
       count(*) AS line_count
FROM payroll_decoded
GROUP BY ALL
