WITH checked (product, key_value) AS (
    SELECT 'participants_pivot', job_number FROM participants_pivot
    UNION ALL
    SELECT 'cost_code_master', jc_key FROM cost_code_master WHERE jc_key IS NOT NULL
    UNION ALL
    SELECT 'invoice_headers', unique_id FROM invoice_headers
)
SELECT product, key_value, count(*) AS row_count FROM checked GROUP BY product, key_value HAVING row_count >= 2
