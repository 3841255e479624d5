"""Point-in-time job snapshots, reconstructed from the job master's version history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import (
    start_of_day,
    timestamp_ntz_literal,
    previous_sunday,
)
from tallybeam.functions.money import cast_to_total_type, sum_or_zero
from tallybeam.operators.intervals import as_of_join
from tallybeam.operators.joins import semi_join
from tallybeam.operators.periods import Calendar, running_balances
from tallybeam.operators.versions import snapshot_as_of
from tallybeam.plans.job_cost.postings import (
    COST_TYPES,
    is_transaction_type,
    read_postings,
)
from tallybeam.plans.jobs.master import report_status, total_contract
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize

_BACKLOG_AMOUNTS = ("total_contract", "jtd_cost", "jtd_work_billed")


def get_jobs_last_sunday(job_master: DataFrame, as_of: date) -> DataFrame:
    """Return the job versions valid at the start of the Sunday before ``as_of``."""
    return snapshot_as_of(job_master, previous_sunday(as_of)).select(
        "version_id",
        "dbid",
        "job",
        "valid_from",
        "active",
        report_status().alias("report_status"),
        total_contract().alias("total_contract"),
        "job_complete",
        "revised_comp_date",
        "actual_complete_date",
        "jtd_cost",
        "jtd_work_billed",
        "estimated_cost_override",
        "percent_complete",
    )


def build_weekly_backlog(job_master: DataFrame, start: date, as_of: date) -> DataFrame:
    """Aggregate the Sunday snapshots from ``start`` to ``as_of`` (exclusive) by company and status.

    To avoid exploding versions into one row per week, each emits a positive delta on its first valid
    Sunday and a negative delta on the first Sunday after it expires. Running totals then give every week.
    """
    first_sunday = previous_sunday(start + timedelta(weeks=1))
    last_sunday = previous_sunday(as_of)
    one_microsecond = F.expr("INTERVAL 1 MICROSECOND")
    effective_sunday = F.next_day(
        F.greatest("valid_from", timestamp_ntz_literal(first_sunday)) - one_microsecond,
        "Sunday",
    )
    expiry_sunday = F.next_day(
        F.least("valid_to", timestamp_ntz_literal(last_sunday)), "Sunday"
    )

    def build_delta(sunday: Column, sign: int) -> Column:
        return F.struct(
            sunday.alias("sunday"), F.lit(sign).cast("tinyint").alias("sign")
        )

    deltas = (
        job_master.where(effective_sunday < expiry_sunday)
        .withColumns(
            {"report_status": report_status(), "total_contract": total_contract()}
        )
        .select(
            "*",
            F.inline(
                F.array(
                    build_delta(effective_sunday, 1), build_delta(expiry_sunday, -1)
                )
            ),
        )
        .where(F.col("sunday") <= last_sunday)
        .groupBy("dbid", "report_status", "sunday")
        .agg(
            F.sum("sign").alias("job_count_change"),
            *(
                sum_or_zero(F.col(name) * F.col("sign")).alias(f"{name}_change")
                for name in _BACKLOG_AMOUNTS
            ),
        )
    )
    sundays = Calendar(
        F.lit(first_sunday), F.lit(last_sunday), F.expr("INTERVAL 7 DAYS")
    )
    balance_cols = {name: f"{name}_change" for name in ("job_count", *_BACKLOG_AMOUNTS)}
    return (
        running_balances(
            deltas, ["dbid", "report_status"], "sunday", sundays, balance_cols
        )
        .where(F.col("job_count") > 0)
        .select(
            "sunday",
            "dbid",
            "report_status",
            "job_count",
            *(cast_to_total_type(name).alias(name) for name in _BACKLOG_AMOUNTS),
            cast_to_total_type(
                F.col("total_contract") - F.col("jtd_work_billed")
            ).alias("backlog"),
        )
    )


def sum_costs_after_close(postings: DataFrame, job_master: DataFrame) -> DataFrame:
    """Sum costs per job where the job was closed at the start of the entry date, even if it was later reopened."""
    job_keys = ["dbid", "job"]
    is_closed = F.col("status") == "Closed"
    daily_costs = (
        postings.where(is_transaction_type(*COST_TYPES))
        .groupBy(*job_keys, "date_stamp")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    candidate_costs = materialize(
        semi_join(daily_costs, job_master.where(is_closed), job_keys)
    )
    status_history = job_master.select(
        *job_keys, "version_id", "valid_from", "valid_to", "status"
    )
    return (
        as_of_join(
            candidate_costs,
            start_of_day("date_stamp"),
            status_history,
            job_keys,
            "version_id",
        )
        .where(is_closed)
        .groupBy(*job_keys)
        .agg(
            F.min("date_stamp").alias("first_entered"),
            F.max("date_stamp").alias("last_entered"),
            F.sum("lines").alias("line_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def job_snapshot_last_sunday(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a snapshot of all jobs as of last Sunday."""
    return get_jobs_last_sunday(
        read_source(spark, source_dir, "job_master"), settings.as_of
    )


def weekly_backlog_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the backlog (contracted but unbilled work) for each past Sunday, by company and status."""
    return build_weekly_backlog(
        read_source(spark, source_dir, "job_master"),
        settings.history_start,
        settings.as_of,
    )


def cost_on_closed_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return costs entered while a job was closed. These reduce margins that were already reported."""
    return sum_costs_after_close(
        read_postings(spark, source_dir), read_source(spark, source_dir, "job_master")
    )
