"""Job records from the accounting system and the base job tables used for reporting."""
