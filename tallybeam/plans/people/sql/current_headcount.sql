WITH lines AS (SELECT * FROM sheet_fields WHERE feed = 'headcount' AND len(field) = 10)
SELECT file_name, line_no, modified, field[1] AS associate_id, field[2] AS reports_to, field[3] AS first_name,
       field[4] AS last_name, field[5] AS job_title, field[6] AS home_department, field[7] AS position_status,
       day[8] AS hire_date, day[9] AS termination_date, amount[10] AS annual_salary
FROM lines
WHERE file_name = (SELECT file_name FROM lines ORDER BY modified DESC, file_name DESC LIMIT 1)
QUALIFY modified = max(modified) OVER (PARTITION BY associate_id)
