"""Plans for the accounting system's general ledger (GL) and the cloud ledger."""
