"""Relationships between jobs on the same loss, primarily emergency-to-rebuild conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions import is_true, indicator
from tallybeam.functions.text import is_number
from tallybeam.operators.graphs import connected_components
from tallybeam.operators.joins import skew_join
from tallybeam.plans.field_ops.milestones import EMERGENCY_WORK
from tallybeam.plans.field_ops.views import FieldOps
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import publish

REBUILD_WORK = "Rebuild"

# Statuses of jobs that are sold but not yet closed.
OPEN_STATUSES = (
    "Work in Progress",
    "Invoice Pending",
    "Pre-Production",
    "Accounts Receivable",
    "Waiting for Final Closure",
    "Completed without Paperwork",
)
# Close reason for completed, fully paid jobs. The source system has variants with and without a trailing space.
PAID_IN_FULL = ("Completed – Paid in Full", "Completed – Paid in Full ")
# Job numbers with this prefix are never eligible for conversion.
_PASSED_MARKER = "-PAS"

_PAIR_COLUMNS = (
    "job_id",
    "job_number",
    "job_name",
    "job_type",
    "status",
    "close_reason",
    "associated_job_id",
)


def pair_won_jobs(records: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Join each won job to its associated won job. A job is won once it is sold or paid in full."""
    is_paid_in_full = (
        (F.col("status") == "Closed")
        & F.isnotnull("date_of_majority_completion")
        & F.col("close_reason").isin(*PAID_IN_FULL)
    )
    won_jobs = materialize(
        records.join(first_dates, "job_id")
        .where(F.col("status").isin(*OPEN_STATUSES) | is_paid_in_full)
        .select(*_PAIR_COLUMNS)
        .distinct()
    )
    associated_columns = ("job_id", "job_number", "job_type", "status", "job_name")
    associated_jobs = won_jobs.select(
        *(F.col(name).alias(f"associated_{name}") for name in associated_columns)
    )
    source_jobs = won_jobs.select(
        "job_id", "job_number", "job_type", "status", "associated_job_id"
    )
    conversion_job_types = (EMERGENCY_WORK, REBUILD_WORK)
    return (
        skew_join(source_jobs, associated_jobs, "associated_job_id", "inner")
        .distinct()
        .withColumns(
            {
                "potential_conversion": indicator(F.col("job_type") == EMERGENCY_WORK),
                "rebuild_conversion": indicator(
                    F.col("job_type").isin(*conversion_job_types)
                    & F.col("associated_job_type").isin(*conversion_job_types)
                ),
            }
        )
    )


def _is_conversion_eligible() -> Column:
    """Match emergency jobs that converted to a rebuild, or were sold and so could have converted."""
    is_sold = F.col("status").isin(*OPEN_STATUSES) | (
        (F.col("status") == "Closed")
        & ~F.col("close_reason").eqNullSafe("Internal Error")
    )
    is_converted_or_sold = F.coalesce(
        F.col("associated_job_type") == REBUILD_WORK, is_sold
    )
    return (
        (F.col("job_type") == EMERGENCY_WORK)
        & ~F.col("job_number").startswith(_PASSED_MARKER)
        & is_converted_or_sold
    )


def _accounting_status() -> Column:
    return (
        F.when(
            F.col("status") == "Closed",
            F.when(F.col("is_costless"), "Unsold").otherwise("Closed"),
        )
        .when(F.col("status").isin("Unknown Status", "Pending Sales"), "Unstarted")
        .otherwise("WIP")
    )


def build_sales_view(
    records: DataFrame, first_dates: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return every job with its conversion details and accounting status.

    Despite its name, ``temp_job_flag`` is true for regular, all-digit job numbers; reports filter on it.
    """
    conversion_columns = (
        "associated_job_number",
        "associated_job_type",
        "associated_job_name",
        "rebuild_conversion",
    )
    conversions = (
        pair_won_jobs(records, first_dates)
        .where(F.col("rebuild_conversion") == 1)
        .select("job_id", *conversion_columns)
    )
    cost_flags = summaries.select(
        "job_id", (F.col("total_job_cost") == 0).alias("is_costless")
    ).distinct()
    return (
        records.join(conversions, "job_id", "left")
        .join(cost_flags, "job_id", "left")
        .select(
            "job_id",
            "job_number",
            "job_name",
            "job_type",
            "status",
            "close_reason",
            "date_added",
            "division",
            "referral_category",
            is_true(is_number(F.replace("job_number", F.lit("-")))).alias(
                "temp_job_flag"
            ),
            *conversion_columns,
            indicator(_is_conversion_eligible()).alias("potential_conversion"),
            _accounting_status().alias("accounting_status"),
        )
        .distinct()
    )


def find_loss_families(records: DataFrame) -> DataFrame:
    """Group jobs into loss families, the connected components of the undirected job association graph."""
    associations = materialize(records.select("job_id", "associated_job_id").distinct())
    jobs = associations.select("job_id").distinct()
    edges = skew_join(
        associations,
        jobs.withColumnRenamed("job_id", "associated_job_id"),
        "associated_job_id",
        "left_semi",
    )
    components = connected_components(edges).toDF("job_id", "family_id")
    family_sizes = components.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return jobs.join(
        skew_join(components, family_sizes, "family_id"), "job_id", "left"
    ).select(
        "job_id",
        F.coalesce("family_id", "job_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def job_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair won jobs with their associated jobs and flag emergency-to-rebuild conversions."""
    ops = FieldOps.read(spark, source_dir)
    return pair_won_jobs(ops.records, ops.first_dates)


def job_detail_prepared(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the sales view of each field-operations job."""
    ops = FieldOps.read(spark, source_dir)
    records = materialize(
        ops.records.select(
            *_PAIR_COLUMNS, "date_added", "division", "referral_category"
        )
    )
    return publish(
        "prepared/job_detail_prepared",
        build_sales_view(records, ops.first_dates, ops.summaries),
        settings,
    )


def associated_job_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's loss family ID (the smallest job ID in the family) and family size."""
    return find_loss_families(FieldOps.read(spark, source_dir).records)
