-- Each CSV line as a list of fields, and the same list read as amounts and as dates.
SELECT file_name, line_no, feed, modified,
       list_transform(
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda raw: nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
       ) AS field,
       list_transform(field, lambda text: try_cast(text AS DECIMAL(18, 2))) AS amount,
       list_transform(field, lambda text: try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE)) AS day
FROM sheet_lines
