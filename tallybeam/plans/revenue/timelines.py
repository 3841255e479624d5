"""Non-overlapping intervals of contract value, cost, billing and manual percent complete for each job.

Postings can be heavily skewed toward one job, so every window here is also partitioned by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import combine_date_time
from tallybeam.functions.money import cast_to_total_type
from tallybeam.operators.intervals import (
    day_before_next,
    minute_before,
    minute_before_next,
)
from tallybeam.operators.joins import skew_join
from tallybeam.operators.windows import (
    SeriesSpec,
    first_block_aggregate,
    running_sum,
    sort_key,
    apply_blocked_window,
    running_sum_by_block,
)
from tallybeam.plans.job_cost.postings import (
    BILLING_TYPE,
    COST_TYPES,
    PROGRESS_TYPE,
    is_transaction_type,
    read_postings,
)
from tallybeam.plans.job_cost.vendor_invoices import get_open_cost_lines
from tallybeam.plans.revenue.events import (
    CONTRACT_VALUE,
    SIZE,
    cost_source,
    aggregate_posting_events,
    read_contract_events,
)
from tallybeam.plans.revenue.recognition import expected_cost
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize

_CONTRACT_SERIES = SeriesSpec(["job"], "start_date", ["seconds", "event_type"])
_COST_SERIES = SeriesSpec(
    ["job", "cost_source"], "start_date", ["seconds", "event_type"]
)
_POSTING_SERIES = SeriesSpec(["job"], "start_date", ["date_stamp", "time_stamp"])


def build_contract_intervals(events: DataFrame) -> DataFrame:
    """Return the running contract value after each event. A job's size (at most one) is summed with its changes."""
    intervals = apply_blocked_window(
        events.withColumnRenamed("event_date", "start_date"),
        _CONTRACT_SERIES,
        end_at=minute_before_next("start_date"),
        contract_value=running_sum("amount"),
    )
    return intervals.select(
        "job",
        "start_date",
        "seconds",
        "event_type",
        "end_at",
        "cost_rate",
        cast_to_total_type("contract_value").alias("contract_value"),
        expected_cost("contract_value").alias("estimated_cost"),
    )


def build_daily_contract_intervals(events: DataFrame) -> DataFrame:
    """Build the legacy intervals, with daily running totals computed separately for size and contract changes."""
    is_size = F.col("event_type") == SIZE
    size_amount = F.when(is_size, F.col("amount"))
    change_amount = F.when(~is_size, F.col("amount"))
    first_event_is_size = F.min_by(is_size, sort_key(*_CONTRACT_SERIES.within))
    intervals = apply_blocked_window(
        events.withColumnRenamed("event_date", "start_date"),
        _CONTRACT_SERIES,
        end_date=day_before_next("start_date"),
        size=running_sum_by_block(size_amount),
        changes=running_sum_by_block(change_amount),
        first_value=first_block_aggregate(
            F.when(first_event_is_size, F.sum(size_amount)).otherwise(
                F.sum(change_amount)
            )
        ),
    )
    contract_value = F.when(is_size, F.col("size")).otherwise(F.col("changes"))
    opening_value = F.when(
        F.col("event_type").isin(SIZE, CONTRACT_VALUE), F.col("first_value")
    ).otherwise(contract_value)
    return intervals.select(
        "job",
        "start_date",
        "seconds",
        "event_type",
        "end_date",
        cast_to_total_type(contract_value).alias("contract_value"),
        expected_cost(contract_value).alias("estimated_cost"),
        cast_to_total_type(opening_value).alias("opening_value"),
        expected_cost(opening_value).alias("opening_cost"),
    )


def build_cost_intervals(events: DataFrame) -> DataFrame:
    cost_events = events.withColumnRenamed("event_date", "start_date").withColumn(
        "cost_source", cost_source()
    )
    return apply_blocked_window(
        cost_events, _COST_SERIES, end_at=minute_before_next("start_date")
    ).select(
        "job", "cost_source", "start_date", "seconds", "event_type", "end_at", "amount"
    )


def _build_posting_intervals(
    postings: DataFrame, start: str, value_col: Column
) -> DataFrame:
    """Build one interval per posting, sequenced by date and entry time, with ``value_col`` as its measure.

    Postings entered at the same time share a ``running_total``. They are aggregated to one row before
    windowing, so that heavy duplication cannot overload a single task. The input is a small subset of
    a large table and is read three times, so it is materialized first.
    """
    entry_keys = [*_POSTING_SERIES.block_keys, *_POSTING_SERIES.within]
    dated_postings = postings.withColumnRenamed(start, "start_date")
    posting_rows = materialize(
        dated_postings.select(*entry_keys, "row_id", "amount", "operator_stamp")
    )
    entry_totals = apply_blocked_window(
        posting_rows.groupBy(*entry_keys).agg(
            F.sum("amount").alias("entry_total"), F.max("row_id").alias("last_row_id")
        ),
        _POSTING_SERIES,
        entry_end=minute_before_next("start_date"),
        running_total=running_sum("entry_total"),
    )
    end_at = F.when(
        F.col("row_id") == F.col("last_row_id"), F.col("entry_end")
    ).otherwise(minute_before("start_date"))
    return skew_join(posting_rows, entry_totals, entry_keys, nulls_match=True).select(
        "row_id",
        "job",
        "start_date",
        end_at.alias("end_at"),
        value_col,
        combine_date_time("date_stamp", "time_stamp").alias("entered_at"),
        "operator_stamp",
    )


def build_billed_intervals(postings: DataFrame) -> DataFrame:
    running_billed = cast_to_total_type("running_total").alias("running_billed")
    return _build_posting_intervals(
        postings.where(is_transaction_type(BILLING_TYPE)),
        "accounting_date",
        running_billed,
    )


def build_override_intervals(postings: DataFrame) -> DataFrame:
    override = F.col("amount").alias("percent_override")
    return _build_posting_intervals(
        postings.where(is_transaction_type(PROGRESS_TYPE)), "transaction_date", override
    )


def contract_timeline(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the contract value and estimated cost of each job over time."""
    return build_contract_intervals(
        materialize(read_contract_events(spark, source_dir, settings))
    )


def contract_timeline_daily(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy contract timeline at daily grain, with each job's opening values."""
    return build_daily_contract_intervals(
        materialize(read_contract_events(spark, source_dir, settings))
    )


def cost_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the posted costs and unposted vendor invoices of each job over time."""
    unposted_costs = get_open_cost_lines(read_source(spark, source_dir, "ap_history"))
    posted_costs = read_postings(spark, source_dir).where(
        is_transaction_type(*COST_TYPES)
    )
    return build_cost_intervals(
        materialize(
            aggregate_posting_events(posted_costs, unposted_costs).drop("override")
        )
    )


def billed_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cumulative amount billed on each job over time."""
    return build_billed_intervals(read_postings(spark, source_dir))


def percent_override_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's manual percent-complete overrides over time, exactly as entered."""
    return build_override_intervals(read_postings(spark, source_dir))
