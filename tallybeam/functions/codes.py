"""Extract segments of job numbers (``YY-TT-NNNNN``) and accounts (``99-DD-NNNN.NN``), and build composite keys.

Codes are sliced by position without validation: a short or malformed code yields a truncated segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, column
from tallybeam.functions.text import head, concat_ws_strict, right_chars


def division(account: ColumnOrName) -> Column:
    return head(account, 5)


def base_account(account: ColumnOrName) -> Column:
    return right_chars(account, 7)


def job_year(job: ColumnOrName) -> Column:
    return head(job, 2)


def job_type_number(job: ColumnOrName) -> Column:
    return right_chars(head(job, 5), 2)


def job_serial(job: ColumnOrName) -> Column:
    return right_chars(job, 5)


def job_division(job: ColumnOrName) -> Column:
    """Derive the division that opened a job from the first two digits of its serial number."""
    return F.concat(F.lit("99-"), head(job_serial(job), 2))


def is_postable(cost_code: ColumnOrName) -> Column:
    """Return whether a cost code accepts postings, i.e. is not a group header."""
    return ~column(cost_code).endswith("-000")


def cost_code_key(job: ColumnOrName, cost_code: ColumnOrName) -> Column:
    return concat_ws_strict("-", job, cost_code)


def build_composite_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts into an uppercase key with no separator, skipping nulls."""
    return F.upper(F.concat_ws("", *parts))


def invoice_key() -> Column:
    """Build the ``unique_id`` join key for the header, amounts and payments of a customer invoice."""
    return build_composite_key("customer", "invoice", "job", "dbid")
