SELECT record_id, bank_account, deposit_id, left(deposit_id, 5) AS prefix, entry_type, accounting_date, addition,
       subtraction, reconciliation_status, cleared_date, voided
FROM (SELECT record_id, cash_entry.* FROM app_records WHERE kind = 'cash_entry')
