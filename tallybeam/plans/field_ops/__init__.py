"""Job, milestone, participant and financial data from the field-operations system."""
