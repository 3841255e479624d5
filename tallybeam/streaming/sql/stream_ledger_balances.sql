WITH months AS (
    SELECT account_no, account_title, book_id, currency, entry_state,
           date_trunc('month', entry_date_at)::DATE AS period_first_day,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
    FROM ledger_entry
    WHERE account_type = 'balancesheet' AND entry_date_at IS NOT NULL
      AND account_title || book_id || currency || entry_state IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_amount) OVER (
              PARTITION BY account_no, account_title, book_id, currency, entry_state ORDER BY period_first_day
          ))::DECIMAL(28, 2) AS ending_amount
FROM months
