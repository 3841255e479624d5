"""Parse uploaded CSV files: payroll, staff rosters and the small company's weekly spreadsheets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.functions.dates import parse_date
from tallybeam.functions.money import AMOUNT_TYPE
from tallybeam.storage.scratch import materialize

# The schema of each feed, in file column order. The files have no header row.
SHEET_SCHEMAS = {
    "payroll": {
        "id": "string",
        "employee_name": "string",
        "date_worked": "date",
        "pay_code": "string",
        "hours": AMOUNT_TYPE,
        "hourly_rate": AMOUNT_TYPE,
        "wages": AMOUNT_TYPE,
        "account": "string",
        "comments": "string",
    },
    "headcount": {
        "associate_id": "string",
        "reports_to": "string",
        "first_name": "string",
        "last_name": "string",
        "job_title": "string",
        "home_department": "string",
        "position_status": "string",
        "hire_date": "date",
        "termination_date": "date",
        "annual_salary": AMOUNT_TYPE,
    },
    "aging": {
        "client": "string",
        "job": "string",
        "not_due": AMOUNT_TYPE,
        "days_1_30": AMOUNT_TYPE,
        "days_31_60": AMOUNT_TYPE,
        "days_61_90": AMOUNT_TYPE,
        "days_over_90": AMOUNT_TYPE,
        "total": AMOUNT_TYPE,
    },
    "wip": {
        "job": "string",
        "team": "string",
        "contract": AMOUNT_TYPE,
        "budget": AMOUNT_TYPE,
        "cost": AMOUNT_TYPE,
        "percent_done": AMOUNT_TYPE,
        "billed": AMOUNT_TYPE,
        "underbilled": AMOUNT_TYPE,
        "overbilled": AMOUNT_TYPE,
    },
}

# Above this many fields, Spark's CSV parser fails the job instead of marking the line as malformed.
_PARSER_FIELD_LIMIT = 20_000
_QUOTED_FIELD = '(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'


@dataclass(frozen=True)
class ParsedFeed:
    """The CSV lines of one feed, parsed into typed columns."""

    feed: str
    lines: DataFrame

    @classmethod
    def parse(cls, sheet_lines: DataFrame, feed: str) -> ParsedFeed:
        return cls(feed, _parse_csv_lines(sheet_lines, feed))

    def stored(self) -> ParsedFeed:
        """Return a materialized copy, for jobs that read the lines more than once."""
        return ParsedFeed(self.feed, materialize(self.lines))

    @property
    def accepted(self) -> DataFrame:
        """The well-formed lines, with parsed columns in place of ``content``.

        Empty fields and unparseable dates or numbers are null. Whitespace is not trimmed.
        """
        return self.lines.where(F.isnull("reason")).drop("feed", "content", "reason")

    @property
    def rejected(self) -> DataFrame:
        """The lines that are blank or have the wrong number of fields, with the rejection ``reason``."""
        return self.lines.where(F.isnotnull("reason")).drop(*SHEET_SCHEMAS[self.feed])


def _parse_csv_lines(sheet_lines: DataFrame, feed: str) -> DataFrame:
    field_types = SHEET_SCHEMAS[feed]
    schema = ", ".join(f"{name} string" for name in (*field_types, "_malformed"))
    line = F.when(_is_within_parser_limit("content"), F.col("content"))
    fields = F.from_csv(
        line, schema, {"escape": '"', "columnNameOfCorruptRecord": "_malformed"}
    )
    # The explode blocks predicate pushdown, so each line is parsed only once.
    lines = sheet_lines.where(F.col("feed") == feed).withColumn(
        "_fields", F.explode(F.array(fields))
    )
    is_blank = F.isnull("content") | (F.col("content") == "")
    is_malformed = F.isnull("_fields") | F.isnotnull("_fields._malformed")
    reason = F.when(is_blank, "blank line").when(
        is_malformed, f"expected {len(field_types)} fields"
    )
    typed_cols = (
        _cast_column(f"_fields.{name}", data_type).alias(name)
        for name, data_type in field_types.items()
    )
    parsed_lines = lines.select(
        *sheet_lines.columns, *typed_cols, reason.alias("reason")
    )
    return parsed_lines.withColumn(
        "content", F.when(F.isnotnull("reason"), F.col("content"))
    )


def _is_within_parser_limit(line_col: str) -> Column:
    delimiter_count = F.regexp_count(
        F.regexp_replace(line_col, _QUOTED_FIELD, ""), F.lit(",")
    )
    return (F.octet_length(line_col) < _PARSER_FIELD_LIMIT) | (
        delimiter_count < _PARSER_FIELD_LIMIT
    )


def _cast_column(name: str, data_type: str) -> Column:
    return parse_date(name) if data_type == "date" else F.col(name).try_cast(data_type)
