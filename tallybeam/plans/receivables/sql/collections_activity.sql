SELECT * EXCLUDE (deleted) FROM ar_activity WHERE NOT deleted AND cash_receipt_type <> 'Not Used'
