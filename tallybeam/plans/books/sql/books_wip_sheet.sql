SELECT file_name, line_no, try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) AS file_date,
       field[1] AS job, field[2] AS team, amount[3] AS contract, amount[4] AS budget, amount[5] AS cost,
       amount[6] AS percent_done, amount[7] AS billed, amount[8] AS underbilled, amount[9] AS overbilled
FROM sheet_fields
WHERE feed = 'wip' AND len(field) = 9 AND job IS NOT NULL
QUALIFY file_date = max(file_date) OVER ()
