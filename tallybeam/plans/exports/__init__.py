"""Exports to downstream systems: the CRM, procurement and payroll."""
