"""Revenue high-water marks and drawdowns, which show where recognised revenue was reversed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import cast_to_total_type
from tallybeam.operators.windows import (
    SeriesSpec,
    with_run_number,
    running_max,
    apply_blocked_window,
)
from tallybeam.plans.revenue.events import RevenueInputs
from tallybeam.plans.revenue.ledger import build_revenue_ledger
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.storage.scratch import materialize

_ENTRY_COLUMNS = (
    "job",
    "action_number",
    "accounting_date",
    "event_type",
    "jtd_revenue",
)
_ENTRY_SERIES = SeriesSpec(["job"], "block", ["action_number"])


def compute_high_water_marks(ledger: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Annotate each ledger entry with its job's running peak revenue, the entry that set it, and any drawdown.

    A drawdown (``fall_number``) lasts until revenue returns to the peak; an entry with null revenue does not end it.
    Entries are numbered consecutively, so no task gets more than ``block_size`` entries of a job, even if they
    all have the same date.
    """
    entries = materialize(ledger.select(*_ENTRY_COLUMNS)).withColumn(
        "block", F.floor(F.col("action_number") / block_size)
    )
    peak = running_max("jtd_revenue", _ENTRY_SERIES, "action_number", "accounting_date")
    entries_with_peak = apply_blocked_window(entries, _ENTRY_SERIES, peak=peak).select(
        *entries.columns,
        F.col("peak.jtd_revenue").alias("peak_revenue"),
        F.col("peak.action_number").alias("peak_action_number"),
        F.col("peak.accounting_date").alias("peak_date"),
        cast_to_total_type(F.col("peak.jtd_revenue") - F.col("jtd_revenue")).alias(
            "shortfall"
        ),
    )
    return with_run_number(
        entries_with_peak, _ENTRY_SERIES, F.col("shortfall") > 0, "fall_number"
    ).drop("block")


def revenue_high_water_mark(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's running peak earned revenue, the entry that set it, and every drawdown from it."""
    inputs = RevenueInputs.plan(spark, source_dir, settings)
    return compute_high_water_marks(
        build_revenue_ledger(inputs, settings.as_of, settings.revenue)
    )
