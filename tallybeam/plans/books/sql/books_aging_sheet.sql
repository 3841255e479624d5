WITH lines AS (
    SELECT *, try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) AS file_date,
           last(field[1] IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no) AS client_name
    FROM sheet_fields WHERE feed = 'aging' AND len(field) = 8
)
SELECT file_name, line_no, client_name, field[2] AS job, amount[3] AS not_due, amount[4] AS days_1_30,
       amount[5] AS days_31_60, amount[6] AS days_61_90, amount[7] AS days_over_90, amount[8] AS total
FROM lines
WHERE job IS NOT NULL
QUALIFY file_date = max(file_date) OVER ()
