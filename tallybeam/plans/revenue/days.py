"""Daily snapshots of each job, for every day that has an event.

The values that revenue looks up by date (the effective contract, cumulative cost and billing, and the
latest percent-complete override) all have a daily grain. They are computed here on one row per job and
day, so window partitions are bounded by a job's number of days rather than its number of postings.
Each event then only needs to join to the row for its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.functions.dates import SECONDS_PER_DAY
from tallybeam.functions.money import cast_to_total_type, coalesce_zero
from tallybeam.operators.intervals import is_covered, forward_fill_step_value
from tallybeam.operators.shuffles import repartition_by_row_count
from tallybeam.operators.windows import SeriesSpec, cumulative_frame, whole
from tallybeam.plans.revenue.events import (
    EVENT_TYPES,
    PERCENT_COMPLETE,
    POSTED_SOURCE,
    SIZE,
    UNPOSTED_SOURCE,
    cost_source,
)
from tallybeam.plans.revenue.recognition import completion_signals, earns_revenue
from tallybeam.settings import RevenueRules
from tallybeam.storage.scratch import materialize

JOB_DAY_SERIES = SeriesSpec(["job"], "accounting_date", ["place_in_day"])

COST_SOURCES = (POSTED_SOURCE, UNPOSTED_SOURCE)

_AMOUNT_COLUMNS = ("cost_amount", "contract_change", "billed")


def _with_intraday_order(events: DataFrame) -> DataFrame:
    """Add a numeric sort key that orders a day's events by time (nulls last), then by event type name."""
    type_rank = F.array_position(F.lit(sorted(EVENT_TYPES)), F.col("event_type"))
    intraday_order = (
        F.coalesce("seconds", F.lit(SECONDS_PER_DAY)) * len(EVENT_TYPES) + type_rank
    )
    return events.withColumnRenamed("event_date", "accounting_date").withColumn(
        "place_in_day", intraday_order
    )


def union_events(cost_events: DataFrame, contract_events: DataFrame) -> DataFrame:
    """Union cost events, which have a ``cost_source``, with contract events, which have a ``contract_change``.

    Contract events are materialized because they are few but take several steps to compute.
    """
    common_columns = (
        *JOB_DAY_SERIES.block_keys,
        "seconds",
        "event_type",
        "place_in_day",
    )
    contract_rows = _with_intraday_order(contract_events).select(
        *common_columns,
        F.lit(0).alias("cost_amount"),
        F.col("amount").alias("contract_change"),
        F.sum("amount")
        .over(cumulative_frame(JOB_DAY_SERIES.inside_block))
        .alias("change_in_day"),
        "billed",
        F.max("override")
        .over(whole(JOB_DAY_SERIES.inside_block))["share"]
        .alias("override"),
    )
    cost_rows = _with_intraday_order(cost_events).select(
        *common_columns,
        cost_source().alias("cost_source"),
        F.col("amount").alias("cost_amount"),
    )
    return cost_rows.unionByName(materialize(contract_rows), allowMissingColumns=True)


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(*JOB_DAY_SERIES.block_keys).agg(
        *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        F.count("cost_source").alias("cost_events"),
        F.count("contract_change").alias("contract_events"),
        F.max_by(F.isnotnull("contract_change"), "place_in_day").alias(
            "ends_with_contract_event"
        ),
        F.bool_or(F.col("event_type") == SIZE).alias("has_size"),
        F.bool_or(F.col("event_type") == PERCENT_COMPLETE).alias("has_override"),
        *(
            F.bool_or(F.col("cost_source") == source).alias(f"has_{source}")
            for source in COST_SOURCES
        ),
        F.max("override").alias("override"),
    )


def build_job_days(
    events: DataFrame, terms: DataFrame, rules: RevenueRules, event_count: int
) -> DataFrame:
    """Aggregate the output of ``union_events`` to one row per job and day.

    A job's undated events are grouped into a separate row that sorts last.

    ``opening_contract``   contract value before the day's first event
    ``contract_in_force``  contract value applied to the day's costs; null if no interval covers the day
    ``closing_contract``   contract value as of the day's last event
    ``final_contract``     contract value as of the job's last event
    ``<source>_runs``      whether an interval of that cost source covers the day
    """
    job_window = JOB_DAY_SERIES.across_blocks
    jtd_cost, jtd_contract, jtd_billed = (
        cast_to_total_type(F.sum(name).over(cumulative_frame(job_window)))
        for name in _AMOUNT_COLUMNS
    )
    running_totals = repartition_by_row_count(
        _aggregate_daily_totals(events), JOB_DAY_SERIES.keys, event_count
    ).select(
        *JOB_DAY_SERIES.block_keys,
        "cost_events",
        "contract_events",
        "has_size",
        "ends_with_contract_event",
        jtd_contract.alias("contract"),
        (jtd_contract - coalesce_zero("contract_change")).alias("opening_contract"),
        F.when(
            is_covered(F.col("contract_events") > 0, JOB_DAY_SERIES), jtd_contract
        ).alias("contract_in_force"),
        *(
            is_covered(F.col(f"has_{source}"), JOB_DAY_SERIES).alias(f"{source}_runs")
            for source in COST_SOURCES
        ),
        jtd_cost.alias("jtd_cost"),
        coalesce_zero(
            F.when(is_covered(F.isnotnull("billed"), JOB_DAY_SERIES), jtd_billed)
        ).alias("jtd_billed"),
        forward_fill_step_value(
            F.col("override"), F.col("has_override"), JOB_DAY_SERIES
        ).alias("percent_override"),
    )
    closing_contract = F.when(
        F.col("ends_with_contract_event"), F.col("contract")
    ).otherwise(F.col("contract_in_force"))
    return (
        running_totals.withColumns(
            {
                "closing_contract": closing_contract,
                "final_contract": F.last(closing_contract).over(whole(job_window)),
            }
        )
        .join(terms, "job", "left")
        .select(
            *running_totals.columns,
            "closing_contract",
            "final_contract",
            "cost_rate",
            earns_revenue().alias("earns_revenue"),
            *(signal.alias(name) for name, signal in completion_signals(rules).items()),
        )
    )


def fall_back_to_final_contract(contract_column: str) -> Column:
    """Replace a null or zero contract value with the value as of the job's last event, if available.

    This is needed because costs often precede any contract.
    """
    return F.coalesce(
        F.when(F.col(contract_column) != 0, F.col(contract_column)),
        "final_contract",
        contract_column,
    )
