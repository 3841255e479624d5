"""Payroll, the staff roster and expense reports."""
