-- Invoice headers for a customer of that code in any company; is_own marks the invoice's own company.
WITH phrases AS (SELECT replace(name, '.', '') AS phrase FROM ar_customer UNION SELECT description FROM job_master),
titled AS (
    SELECT phrase, concat_ws('', array_to_string(list_transform(
               regexp_extract_all(lower(phrase), '(?s)(?:[^\s[:punct:]]|[''`=])+|.'),
               lambda word: upper(word[1]) || word[2:]
           ), '')) AS title
    FROM phrases
)
SELECT t.dbid, t.unique_id, upper(t.customer) AS customer, named.title AS name, upper(t.invoice) AS invoice, t.job,
       described.title AS description, c.telephone, m.cost_account_prefix, c.gl_prefix,
       m.supervisor, m.estimator, m.coordinator, m.marketing, m.jc_admin, c.dbid = t.dbid AS is_own
FROM keyed_ar_txn t
JOIN ar_customer c ON c.customer = t.customer AND NOT c.deleted
LEFT JOIN job_master m ON m.job = t.job AND m.active
LEFT JOIN titled named ON named.phrase = replace(c.name, '.', '')
LEFT JOIN titled described ON described.phrase = m.description
WHERE EXISTS (
    SELECT 1 FROM ar_activity a
    WHERE NOT a.deleted AND a.customer = t.customer AND a.invoice = t.invoice AND a.job = t.job
      AND a.status_type = t.status_type AND a.status_date = t.status_date AND a.status_seq = t.status_seq
)
