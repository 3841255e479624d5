"""Readers for the landed source tables and parsers for their JSON and CSV payloads."""
