-- Cloud-ledger entries with the class of their account.
WITH standard (class, categories) AS (VALUES
    ('Asset', ['Inventory', 'Fixed Assets', 'Other Current Assets', 'Cash and Cash Equivalents',
        'Intercompany Receivable',
               'Accounts Receivable', 'Deposits and Prepayments', 'Goodwill', 'Intangible Assets',
               'Short-Term Investments',
               'Accumulated Depreciation', 'Other Assets', 'Unrealized Currency Gain/Loss', 'Patents',
               'Investment in Subsidiary', 'Escrows and Reserves', 'Long Term Investments']),
    ('Equity', ['Partners Equity', 'Retained Earnings', 'Dividend Paid']),
    ('Expense', ['Advertising and Promotion Expense', 'Other Operating Expense', 'Cost of Sales Revenue',
                 'Professional Services Expense', 'Cost of Services Revenue', 'Payroll Expense', 'Payroll Taxes',
                 'Travel Expense', 'Cost of Goods Sold', 'Other Expenses', 'Compensation Expense', 'Federal Tax',
                 'Depreciation Expense']),
    ('Liability', ['Accounts Payable', 'Other Current Liabilities', 'Accrued Liabilities', 'Note Payable - Current',
                   'Deferred Taxes Liabilities - Long Term', 'Note Payable - Long Term', 'Other Liabilities',
                   'Deferred Revenue - Current']),
    ('Revenue', ['Revenue', 'Revenue - Sales', 'Dividend Income', 'Revenue - Other', 'Other Income',
        'Revenue - Services',
                 'Revenue - Products'])
)
SELECT e.*,
       CASE WHEN class IS NOT NULL OR category IS NULL THEN class
            WHEN normal_balance || '/' || account_type = 'debit/balancesheet' THEN 'Asset'
            WHEN normal_balance || '/' || account_type = 'debit/incomestatement' THEN 'Expense'
            ELSE 'Liability' END AS classification
FROM ledger_entry e LEFT JOIN standard ON list_contains(categories, category)
