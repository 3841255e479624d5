"""The revenue ledger, its intermediate tables, and the reports derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions import indicator
from tallybeam.functions.codes import job_year
from tallybeam.functions.dates import month_start
from tallybeam.functions.money import cast_to_total_type, coalesce_zero
from tallybeam.operators.windows import preceding_frame, spread, whole
from tallybeam.plans.revenue.days import (
    JOB_DAY_SERIES,
    union_events,
    build_job_days,
    fall_back_to_final_contract,
)
from tallybeam.plans.revenue.events import (
    POSTED_SOURCE,
    UNPOSTED_SOURCE,
    RevenueInputs,
    build_contract_events,
    aggregate_posting_events,
    is_cost_event,
)
from tallybeam.plans.revenue.recognition import expected_cost, is_excluded, with_revenue
from tallybeam.settings import DEFAULTS, RevenueRules, Settings
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import publish, run_concurrently

LEDGER_TABLE = "prepared/revenue_model"

_ENTRY_SERIES = replace(JOB_DAY_SERIES, within=["place_in_day", "cost_source"])

_ENTRY_KEYS = ("job", "accounting_date", "seconds", "event_type", "cost_source")
_MEASURE_COLUMNS = ("cost_amount", "contract_value", "estimated_cost")
_INCREMENT_COLUMNS = {
    "incremental_revenue": "jtd_revenue",
    "incremental_cost": "jtd_cost",
    "incremental_billed": "jtd_billed",
}
_BILLING_POSITION_COLUMNS = ("month_revenue", "overbilled", "underbilled")


def ledger_partition() -> Column:
    """Return the ledger's partition key: the year in the job number, since new postings mostly affect recent jobs."""
    return job_year("job")


def _select_report_columns(df: DataFrame, *columns: str) -> DataFrame:
    derived = {
        name: cast_to_total_type(name)
        for name in ("cost_amount", *_INCREMENT_COLUMNS, *_BILLING_POSITION_COLUMNS)
    }
    derived["estimated_cost"] = expected_cost("contract_value")
    derived["cost_rate"] = F.when(F.isnotnull("contract_value"), F.col("cost_rate"))
    return df.select(
        *(derived[name].alias(name) if name in derived else name for name in columns)
    )


def _build_events_and_days(
    inputs: RevenueInputs, rules: RevenueRules
) -> tuple[DataFrame, DataFrame, int]:
    """Return the events, the daily job snapshots, and the event count used to partition both for sorting.

    The postings are read once. Their events are materialized, since both the daily totals and the entries use them.
    """
    independent_dfs = (
        aggregate_posting_events(inputs.postings, inputs.unposted),
        inputs.terms,
    )
    posting_events, terms = run_concurrently(
        inputs.terms.sparkSession, (partial(materialize, df) for df in independent_dfs)
    )
    events = union_events(
        posting_events.where(is_cost_event()),
        build_contract_events(posting_events, terms, rules),
    )
    event_count = events.count()
    return events, build_job_days(events, terms, rules, event_count), event_count


def _build_entries(
    events: DataFrame, job_days: DataFrame, event_count: int
) -> DataFrame:
    """Join events to their daily snapshots in ``job_days`` and add each event's ``contract_value``.

    A cost event uses the contract in force on its day. A contract event uses the contract value immediately
    after it, and yields one row per active cost source, or one row with a null source if none is active.
    """
    is_cost = F.isnull("contract_change")
    candidate_sources = F.when(is_cost, F.array("cost_source")).otherwise(
        F.lit([POSTED_SOURCE, UNPOSTED_SOURCE])
    )
    is_posted = F.col("cost_source") == POSTED_SOURCE
    is_posted_active = F.col(f"{POSTED_SOURCE}_runs")
    is_unposted_active = F.col(f"{UNPOSTED_SOURCE}_runs")
    has_source = is_cost | F.when(is_posted, is_posted_active).otherwise(
        is_unposted_active
    )
    contract_after_event = cast_to_total_type(
        F.col("opening_contract") + F.col("change_in_day")
    )
    return (
        spread(
            events.withColumn("cost_source", F.explode(candidate_sources)),
            job_days,
            _ENTRY_SERIES,
            event_count,
        )
        .where(has_source | (is_posted & ~is_unposted_active))
        .withColumns(
            {
                "cost_source": F.when(has_source, F.col("cost_source")),
                "contract_value": F.when(is_cost, F.col("contract_in_force")).otherwise(
                    contract_after_event
                ),
            }
        )
    )


def _with_earned_revenue(
    df: DataFrame, contract_column: str, rules: RevenueRules
) -> DataFrame:
    return with_revenue(
        df.withColumn("contract_value", fall_back_to_final_contract(contract_column)),
        rules,
    )


def _compute_closings(
    job_days: DataFrame, as_of: date, rules: RevenueRules
) -> DataFrame:
    """Filter to the days reported in the ledger and add the revenue as of each day's last entry."""
    is_reported = (
        F.col("earns_revenue")
        & ~is_excluded(rules)
        & (F.col("accounting_date") <= as_of)
    )
    return _with_earned_revenue(job_days.where(is_reported), "closing_contract", rules)


def build_daily_closings(
    inputs: RevenueInputs, as_of: date, rules: RevenueRules
) -> DataFrame:
    """Return each job's daily closing balances, for reports that need only the last ledger entry of each day."""
    _, job_days, _ = _build_events_and_days(inputs, rules)
    return _compute_closings(job_days, as_of, rules)


def _with_job_context(
    closings: DataFrame, as_of: date, rules: RevenueRules
) -> DataFrame:
    """Add entry counts, opening balances and the job's status as of its latest entry to each daily row."""
    job_window = JOB_DAY_SERIES.across_blocks

    def get_latest_value(column: Column) -> Column:
        return F.last(column).over(whole(job_window))

    both_sources_active = F.col(f"{POSTED_SOURCE}_runs") & F.col(
        f"{UNPOSTED_SOURCE}_runs"
    )
    entry_count = F.col("cost_events") + F.col("contract_events") * F.when(
        both_sources_active, 2
    ).otherwise(1)
    # Use an integer ratio so the factor does not increase the decimal scale and force rounding.
    numerator, denominator = rules.overrun_factor.as_integer_ratio()
    is_overrun = (
        F.col("jtd_cost") * denominator > expected_cost("contract_value") * numerator
    )
    is_idle = F.col("accounting_date") < as_of - timedelta(
        days=rules.stalled_after_days
    )
    is_stalled = is_idle & F.col("percent_complete").between(*rules.stalled_share_range)
    return closings.withColumns(
        {
            "entries_before": coalesce_zero(
                F.sum(entry_count).over(preceding_frame(job_window))
            ),
            "entries_in_all": F.sum(entry_count).over(whole(job_window)),
            **{
                f"opening_{name}": F.lag(name, 1, 0).over(job_window)
                for name in _INCREMENT_COLUMNS.values()
            },
            "latest_date": get_latest_value(F.col("accounting_date")),
            "latest_percent": get_latest_value(F.col("percent_complete")),
            "cost_overrun": get_latest_value(indicator(is_overrun)),
            "to_complete": get_latest_value(indicator(is_stalled)),
            "has_size": F.max(indicator(F.col("has_size"))).over(whole(job_window)),
        }
    )


def build_revenue_ledger(
    inputs: RevenueInputs,
    as_of: date,
    rules: RevenueRules,
    workings: Sequence[str] = (),
) -> DataFrame:
    """Build numbered ledger entries for each sold job up to ``as_of``, with incremental revenue, cost and billing.

    ``workings`` lists intermediate columns to include in the output, such as ``deciding_rule``.
    """
    events, job_days, event_count = _build_events_and_days(inputs, rules)
    job_days = _with_job_context(
        _compute_closings(job_days, as_of, rules), as_of, rules
    )
    row_number_in_day = F.row_number().over(_ENTRY_SERIES.inside_block)
    action_number = F.col("entries_before") + row_number_in_day

    def get_previous_value(jtd_column: str) -> Column:
        return F.when(row_number_in_day == 1, F.col(f"opening_{jtd_column}")).otherwise(
            F.lag(jtd_column).over(_ENTRY_SERIES.inside_block)
        )

    ledger = _with_earned_revenue(
        _build_entries(events, job_days, event_count), "contract_value", rules
    ).withColumns(
        {
            "action_number": action_number,
            "is_latest": indicator(action_number == F.col("entries_in_all")),
            **{
                name: F.col(jtd_column) - get_previous_value(jtd_column)
                for name, jtd_column in _INCREMENT_COLUMNS.items()
            },
        }
    )
    return _select_report_columns(
        ledger,
        *_ENTRY_KEYS,
        "action_number",
        *_MEASURE_COLUMNS,
        "jtd_cost",
        "percent_complete",
        "jtd_revenue",
        "jtd_billed",
        *_INCREMENT_COLUMNS,
        "latest_date",
        "latest_percent",
        "cost_overrun",
        "to_complete",
        "has_size",
        "is_latest",
        *workings,
    )


def compute_billing_position(closings: DataFrame) -> DataFrame:
    """Compute each job's month-end earned revenue and over- or underbilling, for months with ledger entries."""
    job_window = JOB_DAY_SERIES.across_blocks
    month = month_start("accounting_date")
    billing_variance = F.col("jtd_billed") - F.col("jtd_revenue")
    month_ends = (
        closings.withColumns(
            {
                "month_start": month,
                "ends_month": ~month.eqNullSafe(F.lead(month).over(job_window)),
            }
        )
        .where("ends_month")
        .withColumns(
            {
                "month_revenue": F.col("jtd_revenue")
                - F.lag("jtd_revenue", 1, 0).over(job_window),
                "overbilled": F.when(billing_variance < 0, 0).otherwise(
                    billing_variance
                ),
                "underbilled": F.when(billing_variance > 0, 0).otherwise(
                    -billing_variance
                ),
            }
        )
    )
    return _select_report_columns(
        month_ends,
        "job",
        "month_start",
        "contract_value",
        "jtd_cost",
        "jtd_revenue",
        "jtd_billed",
        *_BILLING_POSITION_COLUMNS,
    )


def cost_contract_asof(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cost and contract events in one table, each with its as-of contract value."""
    events, job_days, event_count = _build_events_and_days(
        RevenueInputs.plan(spark, source_dir, settings), settings.revenue
    )
    return _select_report_columns(
        _build_entries(events, job_days, event_count),
        *_ENTRY_KEYS,
        *_MEASURE_COLUMNS,
        "cost_rate",
    )


def job_to_date_cost(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return job-to-date cost at every event, backfilling null or zero contract values from the job's last event."""
    events, job_days, event_count = _build_events_and_days(
        RevenueInputs.plan(spark, source_dir, settings), settings.revenue
    )
    filled_entries = _build_entries(events, job_days, event_count).withColumn(
        "contract_value", fall_back_to_final_contract("contract_value")
    )
    return _select_report_columns(
        filled_entries, *_ENTRY_KEYS, *_MEASURE_COLUMNS, "cost_rate", "jtd_cost"
    )


def earned_revenue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return job-to-date earned revenue and billing at every event of a sold job, including future and undated ones."""
    events, job_days, event_count = _build_events_and_days(
        RevenueInputs.plan(spark, source_dir, settings), settings.revenue
    )
    return _select_report_columns(
        _with_earned_revenue(
            _build_entries(events, job_days.where("earns_revenue"), event_count),
            "contract_value",
            settings.revenue,
        ),
        *_ENTRY_KEYS,
        *_MEASURE_COLUMNS,
        "jtd_cost",
        "percent_override",
        "percent_actual",
        "percent_complete",
        "jtd_revenue",
        "jtd_billed",
    )


def revenue_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the percent-of-completion revenue ledger, with flags on overrun and stalled jobs."""
    ledger = build_revenue_ledger(
        RevenueInputs.plan(spark, source_dir, settings),
        settings.as_of,
        settings.revenue,
    )
    return publish(LEDGER_TABLE, ledger, settings, ledger_partition())


def over_under_billing(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly work-in-progress schedule, with each job's overbilled or underbilled amount."""
    inputs = RevenueInputs.plan(spark, source_dir, settings)
    return compute_billing_position(
        build_daily_closings(inputs, settings.as_of, settings.revenue)
    )
