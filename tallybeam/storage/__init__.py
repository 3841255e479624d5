"""Output storage: published tables, export directories and scratch space."""
