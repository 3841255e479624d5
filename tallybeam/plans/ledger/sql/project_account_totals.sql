SELECT project_id, account_title, account_type, item_id, sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS entry_count
FROM ledger_entry
WHERE project_id IS NOT NULL
GROUP BY ALL
