"""Generic DataFrame operators shared across products, with no accounting logic.

Each is designed for skewed input, where a single key may account for a large fraction of the rows.
"""
