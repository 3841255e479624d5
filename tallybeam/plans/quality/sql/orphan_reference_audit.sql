WITH pointers (link, kind, dbid, key_value, amount) AS (
    SELECT 'job_cost_txn.job', 'job', dbid, job, amount FROM job_cost_txn WHERE NOT deleted
    UNION ALL
    SELECT 'gl_txn.job', 'job', dbid, job, coalesce(debit, 0) + coalesce(credit, 0) FROM gl_txn WHERE NOT deleted
    UNION ALL
    SELECT 'ar_txn.job', 'job', dbid, job, amount FROM ar_txn WHERE NOT deleted
    UNION ALL
    SELECT 'ar_txn.customer', 'customer', dbid, customer, amount FROM ar_txn WHERE NOT deleted
),
masters (kind, dbid, key_value, is_current) AS (
    SELECT 'job', dbid, job, active FROM job_master
    UNION ALL
    SELECT 'customer', dbid, customer, deleted IS FALSE FROM ar_customer
),
totals AS (
    SELECT link, kind, dbid, key_value, count(*) AS row_count, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS amount
    FROM pointers WHERE key_value <> '' GROUP BY ALL
)
SELECT link, t.dbid, t.key_value,
       CASE WHEN bool_or(m.dbid = t.dbid AND m.key_value = t.key_value) THEN 'retired'
            WHEN bool_or(is_current AND m.key_value = t.key_value) THEN 'other company'
            WHEN bool_or(is_current) THEN 'case differs' ELSE 'unknown' END AS cause,
       row_count, amount
FROM totals t LEFT JOIN masters m ON m.kind = t.kind AND upper(m.key_value) = upper(t.key_value)
GROUP BY link, t.dbid, t.key_value, row_count, amount
HAVING bool_or(is_current AND m.dbid = t.dbid AND m.key_value = t.key_value) IS NOT TRUE
