"""Revenue audit trail and restatements since the last period close."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions import indicator
from tallybeam.functions.dates import (
    combine_date_time,
    start_of_day,
    timestamp_ntz_literal,
)
from tallybeam.functions.money import cast_to_total_type, coalesce_zero
from tallybeam.operators.joins import skew_join, anti_join
from tallybeam.operators.versions import snapshot_as_of
from tallybeam.plans.job_cost.postings import clean_postings
from tallybeam.plans.job_cost.vendor_invoices import get_open_cost_lines
from tallybeam.plans.revenue.events import (
    COMPLETE_DATE,
    EVENT_KEYS,
    REBUILD_GRACE_ENDS,
    SHORT_JOB_GRACE_ENDS,
    SIZE,
    UNPOSTED,
    WORK_BILLED,
    RevenueInputs,
    build_job_terms,
    with_event_keys,
)
from tallybeam.plans.revenue.ledger import (
    compute_billing_position,
    build_daily_closings,
    over_under_billing,
    build_revenue_ledger,
)
from tallybeam.settings import DEFAULTS, RevenueRules, Settings
from tallybeam.sources.tables import read_sources
from tallybeam.storage.scratch import materialize

# These events recalculate the entire job, so all of the job's postings are attributed to them.
_JOB_LEVEL_EVENTS = (COMPLETE_DATE, REBUILD_GRACE_ENDS, SHORT_JOB_GRACE_ENDS)
_JOB_LEVEL = "whole job"
_ENTRY_AUDIT_COLUMNS = ("entered_at", "operator_stamp")
_RESTATED_MEASURES = ("contract_value", "jtd_cost", "jtd_revenue", "jtd_billed")


def _count_postings_by_operator(inputs: RevenueInputs) -> DataFrame:
    """Count postings by event, operator and entry timestamp. Events without postings get one row with a count of 0."""
    postings = with_event_keys(inputs.postings).withColumn(
        "entered_at", combine_date_time("date_stamp", "time_stamp")
    )
    counts_by_event = materialize(
        postings.groupBy(*EVENT_KEYS, *_ENTRY_AUDIT_COLUMNS).agg(
            F.count("*").alias("posting_count")
        )
    )
    counts_by_job = counts_by_event.groupBy("job", *_ENTRY_AUDIT_COLUMNS).agg(
        F.sum("posting_count").alias("posting_count")
    )
    jobs = inputs.terms.select("job")
    created_at = start_of_day("created_date") + F.expr("INTERVAL 1 SECOND") * F.col(
        "created_seconds"
    )

    posting_counts = counts_by_event.where(F.isnotnull("event_type"))
    for event_type, df in (
        (_JOB_LEVEL, counts_by_job),
        (_JOB_LEVEL, anti_join(jobs, counts_by_event, "job")),
        (UNPOSTED, jobs),
        (SIZE, inputs.terms.select("job", created_at.alias("entered_at"))),
    ):
        posting_counts = posting_counts.unionByName(
            df.withColumn("event_type", F.lit(event_type)), allowMissingColumns=True
        )
    return posting_counts.withColumn("posting_count", coalesce_zero("posting_count"))


def build_audit_trail(
    inputs: RevenueInputs, as_of: date, rules: RevenueRules
) -> DataFrame:
    """Build one row per ledger entry, operator and entry timestamp, with the rule that set its percent complete.

    The entry's measures repeat on each of its rows. An inner join is used so that Spark can split the skewed
    partitions caused by the many operator rows of a large job's job-level events.
    """
    ledger = build_revenue_ledger(
        inputs, as_of, rules, workings=["deciding_rule", "days_overdue"]
    )
    original_type = F.col("shown_type")
    is_undated = original_type.isin(*_JOB_LEVEL_EVENTS, SIZE, UNPOSTED)
    keyed_ledger = ledger.withColumnRenamed("event_type", "shown_type").withColumns(
        {
            "event_type": F.when(
                original_type.isin(*_JOB_LEVEL_EVENTS), _JOB_LEVEL
            ).otherwise(original_type),
            "event_date": F.when(~is_undated, F.col("accounting_date")),
            "seconds": F.when(
                ~is_undated & (original_type != WORK_BILLED), F.col("seconds")
            ),
        }
    )
    return skew_join(
        keyed_ledger,
        _count_postings_by_operator(inputs),
        EVENT_KEYS,
        "inner",
        nulls_match=True,
    ).select(
        "job",
        "action_number",
        "accounting_date",
        original_type.alias("event_type"),
        "cost_source",
        *_ENTRY_AUDIT_COLUMNS,
        "posting_count",
        "deciding_rule",
        indicator(F.col("days_overdue") >= rules.short_job_grace_days).alias(
            "past_14_days"
        ),
        indicator(F.col("days_overdue") >= rules.rebuild_grace_days).alias(
            "past_21_days"
        ),
        "percent_complete",
        "jtd_revenue",
        "incremental_revenue",
    )


def read_inputs_as_of(
    spark: SparkSession, source_dir: str, cutoff: date, settings: Settings
) -> RevenueInputs:
    """Read the revenue inputs as of the start of the ``cutoff`` date. Deletions and cost rates have no history."""
    job_cost_txn, cost_rate_bands = read_sources(
        spark, source_dir, "job_cost_txn", "cost_rate_bands"
    )
    job_master, ap_history = (
        snapshot_as_of(history, cutoff).withColumn("active", F.lit(True))
        for history in read_sources(spark, source_dir, "job_master", "ap_history")
    )
    postings = clean_postings(
        job_cost_txn.where(F.col("synced") <= timestamp_ntz_literal(cutoff))
    )
    terms = materialize(
        build_job_terms(job_master, cost_rate_bands, settings.cost_rates)
    )
    return RevenueInputs(postings, get_open_cost_lines(ap_history), terms)


def find_restatements(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the job-months added, removed or changed between two ``compute_billing_position`` results."""
    sides = {"reported": reported, "restated": restated}
    before, after = (
        df.select("job", "month_start", F.struct(*_RESTATED_MEASURES).alias(side))
        for side, df in sides.items()
    )
    change_type = (
        F.when(F.isnull("reported"), "added")
        .when(F.isnull("restated"), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, ["job", "month_start"], "full")
        .where(~F.col("reported").eqNullSafe(F.col("restated")))
        .select(
            "job",
            "month_start",
            change_type.alias("change"),
            *(
                F.col(side)[measure].alias(f"{side}_{measure}")
                for measure in _RESTATED_MEASURES
                for side in sides
            ),
            cast_to_total_type(
                coalesce_zero("restated.jtd_revenue")
                - coalesce_zero("reported.jtd_revenue")
            ).alias("revenue_change"),
        )
    )


def revenue_audit_trail(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every revenue ledger entry with its posting operators, entry timestamps and applied recognition rule."""
    return build_audit_trail(
        RevenueInputs.read(spark, source_dir, settings),
        settings.as_of,
        settings.revenue,
    )


def revenue_restatement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return job measures for closed months that late postings or edits have changed since the last close."""
    close_date = settings.last_close
    inputs_at_close = read_inputs_as_of(
        spark, source_dir, close_date + timedelta(days=1), settings
    )
    reported = compute_billing_position(
        build_daily_closings(inputs_at_close, close_date, settings.revenue)
    )
    return find_restatements(
        reported,
        over_under_billing(spark, source_dir, settings).where(
            F.col("month_start") <= close_date
        ),
    )
