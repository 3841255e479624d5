SELECT project_id, item_id, sum(amount)::DECIMAL(28, 2) AS amount, sum(entry_count)::BIGINT AS entry_count
FROM project_account_totals
GROUP BY ALL
