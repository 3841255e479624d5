SELECT DISTINCT book_id, entry_state, currency, period_first_day,
       'Adj. Net Income' AS account_title, 'balancesheet' AS account_type,
       'Retained Earnings' AS category, 'Equity' AS classification,
       (sum(net_amount) OVER (PARTITION BY book_id, entry_state, currency ORDER BY period_index))::DECIMAL(28, 2)
           AS amount
FROM ledger_balances b
WHERE b.account_type = 'incomestatement'
