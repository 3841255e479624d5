WITH parts AS (
    SELECT if(account_type = 'balancesheet', 'balance_sheet', 'profit_and_loss') AS statement,
           book_id, entry_state, currency, period_first_day, classification, category,
           if(account_type = 'balancesheet', ending_amount, net_amount) AS amount
    FROM ledger_balances WHERE account_type IN ('balancesheet', 'incomestatement')
    UNION ALL
    SELECT 'balance_sheet', book_id, entry_state, currency, period_first_day, classification, category, amount
    FROM retained_earnings
),
summed AS (
    SELECT statement, book_id, entry_state, currency, period_first_day,
           ['category', 'classification', 'total'][1 + grouping(classification) + grouping(category)] AS level,
           classification, category, sum(amount)::DECIMAL(28, 2) AS amount
    FROM parts
    GROUP BY statement, book_id, entry_state, currency, period_first_day, ROLLUP (classification, category)
)
SELECT *,
       if(statement = 'profit_and_loss', sum(amount) OVER (
           PARTITION BY statement, book_id, entry_state, currency, level, classification, category,
               year(period_first_day)
           ORDER BY period_first_day
       ), NULL)::DECIMAL(28, 2) AS year_to_date,
       max(amount) OVER (
           PARTITION BY statement, book_id, entry_state, currency, level, classification, category
           ORDER BY period_first_day RANGE BETWEEN INTERVAL 1 YEAR PRECEDING AND INTERVAL 1 YEAR PRECEDING
       ) AS prior_year_amount
FROM summed
