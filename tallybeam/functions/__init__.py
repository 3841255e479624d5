"""Column expressions for codes, text, dates and money, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, otherwise 0."""
    return is_true(condition).cast("int")
