"""Customer invoices, payments and outstanding balances."""
