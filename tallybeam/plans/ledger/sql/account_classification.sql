SELECT DISTINCT account_no, account_title, account_type, category, normal_balance, classification
FROM classified_entries
