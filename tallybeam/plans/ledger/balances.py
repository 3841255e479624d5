"""Monthly balances over the cloud ledger's full date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import month_start
from tallybeam.functions.money import cast_to_total_type, sum_or_zero
from tallybeam.operators.periods import Calendar, running_balances
from tallybeam.plans.ledger.accounts import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    classification,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.warehouse import Warehouse, publish

SERIES_KEYS = (
    "account_no",
    "account_title",
    "account_type",
    "category",
    "classification",
    "book_id",
    "currency",
    "entry_state",
)
_PERIOD_COLUMNS = ("period_first_day", "period_last_day", "period_index")

# The equity line under which net income is shown.
RETAINED_EARNINGS_LINE = {
    "account_title": "Adj. Net Income",
    "account_type": BALANCE_SHEET,
    "category": "Retained Earnings",
    "classification": "Equity",
}


def is_reportable(*account_types: str) -> Column:
    """Return whether an entry has one of ``account_types`` and no nulls in the required reporting columns."""
    reportable = F.col("account_type").isin(*account_types)
    for name in (
        "entry_date_at",
        "account_title",
        "book_id",
        "currency",
        "entry_state",
    ):
        reportable &= F.isnotnull(name)
    return reportable


def get_ledger_calendar(ledger_entry: DataFrame) -> Calendar:
    first_month, last_month = (
        ledger_entry.select(month_start(agg_fn("entry_date_at"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    return Calendar(first_month, last_month, F.expr("INTERVAL 1 MONTH"))


def _compute_monthly_totals(
    entries: DataFrame, keys: Sequence[str], months: Calendar
) -> DataFrame:
    """Compute ``net_amount`` and its ``cumulative`` sum for every key and month.

    Non-reportable entries contribute their key but not their amount.
    """
    reportable_amount = F.when(
        is_reportable(BALANCE_SHEET, INCOME_STATEMENT), F.col("amount")
    )
    movements = entries.groupBy(
        *keys, month_start("entry_date_at").alias("period_first_day")
    ).agg(sum_or_zero(reportable_amount).alias("net_amount"))
    return running_balances(
        movements, keys, "period_first_day", months, {"cumulative": "net_amount"}
    )


def compute_monthly_balances(ledger_entry: DataFrame) -> DataFrame:
    """Compute balances for each series and month. Only balance-sheet accounts carry a balance forward."""
    months = get_ledger_calendar(ledger_entry)
    totals = _compute_monthly_totals(
        ledger_entry.withColumn("classification", classification()), SERIES_KEYS, months
    )

    def carry_forward(amount: Column) -> Column:
        return cast_to_total_type(
            F.when(F.col("account_type") == BALANCE_SHEET, amount).otherwise(0)
        )

    return totals.select(
        *SERIES_KEYS,
        "period_first_day",
        F.last_day("period_first_day").alias("period_last_day"),
        (F.months_between("period_first_day", months.first).cast("int") + 1).alias(
            "period_index"
        ),
        "net_amount",
        carry_forward(F.col("cumulative") - F.col("net_amount")).alias(
            "beginning_amount"
        ),
        carry_forward(F.col("cumulative")).alias("ending_amount"),
    )


def build_month_spine(balances: DataFrame) -> DataFrame:
    """Build a date spine with one row per series and month, for reports to join other metrics to."""
    return balances.select(
        *SERIES_KEYS,
        F.trunc("period_first_day", "year").alias("date_year"),
        *_PERIOD_COLUMNS,
    )


def compute_cumulative_net_income(ledger_entry: DataFrame) -> DataFrame:
    """Compute cumulative net income from the ledger's first month, without resetting at year end."""
    keys = ("book_id", "entry_state", "currency")
    income_entries = ledger_entry.where(F.col("account_type") == INCOME_STATEMENT)
    return _compute_monthly_totals(
        income_entries, keys, get_ledger_calendar(ledger_entry)
    ).select(
        *keys,
        "period_first_day",
        *(F.lit(value).alias(name) for name, value in RETAINED_EARNINGS_LINE.items()),
        cast_to_total_type("cumulative").alias("amount"),
    )


def ledger_balances(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each account's monthly opening balance, net change and closing balance, plus the month spine."""
    warehouse = Warehouse(spark, settings)
    ledger_entry = read_source(spark, source_dir, "ledger_entry")
    balances = warehouse.publish(
        "raw/ledger_balances", compute_monthly_balances(ledger_entry)
    )
    warehouse.publish("raw/ledger_month_spine", build_month_spine(balances))
    return balances


def ledger_month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cloud ledger's month spine: one row per account, book, currency, state and month."""
    return build_month_spine(
        compute_monthly_balances(read_source(spark, source_dir, "ledger_entry"))
    )


def retained_earnings(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish cumulative net income as an equity line, which makes the balance sheet balance."""
    earnings = compute_cumulative_net_income(
        read_source(spark, source_dir, "ledger_entry")
    )
    return publish("raw/retained_earnings", earnings, settings)
