WITH counted AS (
    SELECT [account_no, account_title, account_type, category, classification, book_id, currency, entry_state]
           AS series,
           last_day(entry_date_at) AS period_last_day, sum(amount) AS moved
    FROM classified_entries
    WHERE account_type IN ('balancesheet', 'incomestatement')
      AND account_title || book_id || currency || entry_state IS NOT NULL
    GROUP BY ALL
),
slots AS (
    SELECT *, [account_no, account_title, account_type, category, classification, book_id, currency, entry_state]
           AS series
    FROM ledger_month_spine
),
closed AS (
    SELECT slots.* EXCLUDE (date_year), coalesce(moved, 0)::DECIMAL(28, 2) AS net_amount,
           if(account_type = 'balancesheet', sum(coalesce(moved, 0)) OVER (PARTITION BY series ORDER BY period_index),
               0)
               ::DECIMAL(28, 2) AS closing
    FROM slots LEFT JOIN counted USING (series, period_last_day)
)
SELECT * EXCLUDE (series, closing),
       lag(closing, 1, 0) OVER (PARTITION BY series ORDER BY period_index) AS beginning_amount,
       closing AS ending_amount
FROM closed
