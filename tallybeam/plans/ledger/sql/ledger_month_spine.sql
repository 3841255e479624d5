WITH months AS (
    SELECT unnest(starts)::DATE AS first_day, generate_subscripts(starts, 1) AS place
    FROM (
        SELECT generate_series(date_trunc('month', min(entry_date_at)), max(entry_date_at), INTERVAL 1 MONTH) AS starts
        FROM ledger_entry
    )
),
series AS (
    SELECT DISTINCT account_no, account_title, account_type, category, classification, book_id, currency, entry_state
    FROM classified_entries
)
SELECT series.*, make_date(year(first_day), 1, 1) AS date_year, first_day AS period_first_day,
       last_day(first_day) AS period_last_day, place::INTEGER AS period_index
FROM series, months
