SELECT file_name, line_no, field[1][:3] || field[1][5:] AS employee_id, field[2] AS employee_name,
       day[3] AS date_worked,
       field[4] AS pay_code, amount[5] AS hours, amount[6] AS hourly_rate, amount[7] AS wages, field[8] AS account,
       if(piece[1][:5] IN ('0', '-'), '', piece[1][:5]) AS prefix,
       piece[1][6:6] AS type_code,
       CASE type_code WHEN 'A' THEN 'Admin' WHEN 'F' THEN 'Field'
       WHEN 'P' THEN 'Production' ELSE 'N/A' END AS employee_type,
       piece[2][:3] AS location, piece[3][:11] AS job_number, field[9] AS comments
FROM (SELECT *, string_split(replace(field[8], '.', ''), '/') AS piece FROM sheet_fields)
WHERE feed = 'payroll' AND len(field) = 9
