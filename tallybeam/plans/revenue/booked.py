"""Revenue booked to the revenue accounts, and its variance from earned revenue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybeam.functions.codes import base_account, division
from tallybeam.functions.dates import month_start
from tallybeam.functions.money import cast_to_total_type, total, sum_or_zero
from tallybeam.operators.versions import filter_not_deleted
from tallybeam.operators.windows import cumulative_frame, whole
from tallybeam.plans.job_cost.postings import read_postings
from tallybeam.plans.revenue.ledger import over_under_billing
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.warehouse import publish

_KEYS = (
    "source",
    "dbid",
    "accounting_date",
    "account",
    "division",
    "invoice",
    "job",
    "batch",
)


def compute_booked_revenue(
    postings: DataFrame, ar_txn: DataFrame, revenue_accounts: Sequence[str]
) -> DataFrame:
    """Aggregate booked revenue from job cost postings and receivables.

    Job cost already contains all job revenue, so only receivables invoiced without a job are included.
    """
    job_postings = postings.withColumn("source", F.lit("JC"))
    non_job_receivables = (
        filter_not_deleted(ar_txn)
        .where(F.isnull("job"))
        .withColumns(
            {
                "source": F.lit("AR"),
                "account": base_account("credit_account"),
                "division": division("credit_account"),
            }
        )
    )
    return (
        job_postings.select(*_KEYS, "amount")
        .union(non_job_receivables.select(*_KEYS, "amount"))
        .where(F.col("account").isin(list(revenue_accounts)))
        .groupBy(*_KEYS)
        .agg(total("amount").alias("amount"))
    )


def compute_monthly_accruals(
    billing_positions: DataFrame,
    postings: DataFrame,
    revenue_accounts: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Compute job-to-date earned and booked revenue for each ledger job and month with either kind of activity.

    ``billing_positions`` is the output of ``compute_billing_position``. Earned revenue is forward-filled across
    months without ledger entries. ``accrual`` is the amount to add to the books at month end, or null where
    earned revenue is unknown.
    """
    bookings = postings.where(
        F.col("account").isin(list(revenue_accounts))
        & (F.col("accounting_date") <= as_of)
    )
    combined = billing_positions.select(
        "job", "month_start", "jtd_revenue", F.lit(True).alias("in_ledger")
    ).unionByName(
        bookings.select(
            "job", month_start("accounting_date").alias("month_start"), "amount"
        ),
        allowMissingColumns=True,
    )
    job_window = Window.partitionBy("job").orderBy("month_start")
    last_entry = F.last(
        F.when(F.col("in_ledger"), F.struct("jtd_revenue")), ignorenulls=True
    ).over(cumulative_frame(job_window))
    earned = F.when(last_entry.isNull(), 0).otherwise(last_entry["jtd_revenue"])
    booked = F.sum("booked").over(cumulative_frame(job_window))
    return (
        combined.groupBy("job", "month_start")
        .agg(
            F.bool_or("in_ledger").alias("in_ledger"),
            F.max("jtd_revenue").alias("jtd_revenue"),
            sum_or_zero("amount").alias("booked"),
        )
        .withColumn("is_modelled", F.bool_or("in_ledger").over(whole(job_window)))
        .where("is_modelled")
        .select(
            "job",
            "month_start",
            cast_to_total_type(earned).alias("jtd_earned"),
            cast_to_total_type(booked).alias("jtd_booked"),
            cast_to_total_type(earned - booked).alias("accrual"),
        )
    )


def recognised_revenue_by_source(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish booked revenue from job cost together with receivables that have no job."""
    ar_txn = read_source(spark, source_dir, "ar_txn")
    revenue = compute_booked_revenue(
        read_postings(spark, source_dir), ar_txn, settings.revenue_accounts
    )
    return publish("prepared/recognised_revenue_by_source", revenue, settings)


def earned_vs_booked_revenue(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's month-end accrual: earned revenue minus booked revenue."""
    billing_positions = over_under_billing(spark, source_dir, settings)
    postings = read_postings(spark, source_dir)
    return compute_monthly_accruals(
        billing_positions, postings, settings.revenue_accounts, settings.as_of
    )
