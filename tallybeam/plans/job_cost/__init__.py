"""Job-cost postings, cost codes and unposted vendor invoices."""
