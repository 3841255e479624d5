"""Date and time helpers. Timestamps are ``timestamp_ntz``, so nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, column
from tallybeam.functions.text import head

SECONDS_PER_DAY = 86_400

_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_TIME_OF_DAY_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def previous_sunday(day: date) -> date:
    """Return the last Sunday strictly before ``day``."""
    return day - timedelta(days=day.isoweekday())


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is converted to midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def start_of_day(day: ColumnOrName) -> Column:
    return column(day).cast("timestamp_ntz")


def month_start(value: ColumnOrName) -> Column:
    return F.trunc(value, "month")


def week_start(value: ColumnOrName) -> Column:
    """Return the Monday on or before ``value``."""
    return F.trunc(value, "week")


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return F.when(column(text).rlike(_ISO_DATE_PATTERN), column(text).try_cast("date"))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the date at the start of the string, ignoring any trailing time or time zone."""
    return parse_date(head(text, 10))


def parse_time_to_seconds(text: ColumnOrName) -> Column:
    """Parse ``HH:MM:SS`` into seconds since midnight, returning null for an invalid time of day."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).cast("int") for start in (1, 4, 7)
    )
    return F.when(
        column(text).rlike(_TIME_OF_DAY_PATTERN), hours * 3600 + minutes * 60 + seconds
    )


def seconds_of_day(timestamp: ColumnOrName) -> Column:
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def combine_date_time(day: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and an ``HH:MM:SS`` string into a timestamp, returning null if either is null or invalid."""
    return start_of_day(day) + F.expr("INTERVAL 1 SECOND") * parse_time_to_seconds(
        time_text
    )
