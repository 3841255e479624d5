"""Map the small company's jobs to the main job table schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import month_start
from tallybeam.functions.money import cast_to_total_type, size_group, total
from tallybeam.functions.text import map_literal_values
from tallybeam.operators.joins import skew_join
from tallybeam.plans.field_ops.views import FieldOps
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source, select_records_by_kind

# Map the books application's job statuses to their accounting and reporting equivalents.
ACCOUNTING_STATUSES = {
    "NotAwarded": "Void",
    "Pending": "Unstarted",
    "InProgress": "In progress",
    "Closed": "Closed",
}
REPORT_STATUSES = {
    "Pending": "Unstarted",
    "Closed": "Closed",
    "InProgress": "WIP",
    "0": "WIP",
}


def _aggregate_billing(app_records: DataFrame, as_of: date) -> DataFrame:
    is_current_month = month_start("txn_date") == as_of.replace(day=1)
    return (
        select_records_by_kind(app_records, "books_invoice")
        .groupBy(F.col("customer_name").alias("full_name"))
        .agg(
            total("subtotal").alias("jtd_work_billed"),
            total(F.when(is_current_month, F.col("subtotal")).otherwise(0)).alias(
                "mtd_work_billed"
            ),
            (-total("applied_amount")).alias("jtd_payments"),
        )
    )


def _get_field_ops_metrics(ops: FieldOps) -> DataFrame:
    """Return field-operations metrics by job number. ``date_paid`` comes from the associated job."""
    records = ops.records.select(
        "job_id", "job_number", "associated_job_id", F.col("status").alias("ops_status")
    )
    costs = ops.summaries.select(
        "job_id", F.col("total_job_cost").alias("jtd_cost"), "estimated_gp_share"
    )
    paid_dates = ops.latest_dates.select(
        F.col("job_id").alias("associated_job_id"), "date_paid"
    )
    job_metrics = (
        records.distinct()
        .join(costs.distinct(), "job_id", "left")
        .join(ops.roles.select("job_id", "supervisor", "estimator"), "job_id", "left")
    )
    return skew_join(job_metrics, paid_dates, "associated_job_id").withColumnRenamed(
        "job_number", "job"
    )


def build_books_jobs(app_records: DataFrame, ops: FieldOps, as_of: date) -> DataFrame:
    """Return one row per job and estimate.

    The books application does not track job costs, so progress is derived from field operations.
    """
    jobs = (
        select_records_by_kind(app_records, "books_customer")
        .where(F.isnotnull("parent_id"))
        .withColumnRenamed("name", "job")
    )
    estimates = select_records_by_kind(app_records, "books_estimate").select(
        F.col("customer_id").alias("record_id"),
        cast_to_total_type("total_amount").alias("total_contract"),
    )
    job_financials = skew_join(
        skew_join(jobs, estimates, "record_id"),
        _aggregate_billing(app_records, as_of),
        "full_name",
    )
    budget = F.col("total_contract") * (1 - F.col("estimated_gp_share"))
    fallback_status = F.when(F.isnull("job_status"), "WIP").otherwise("Complete")
    return (
        skew_join(job_financials, _get_field_ops_metrics(ops), "job")
        .select(
            "record_id",
            "job",
            F.col("full_name").alias("customer_name"),
            F.col("job_desc").alias("description"),
            map_literal_values("job_status", ACCOUNTING_STATUSES).alias("status"),
            F.coalesce(
                map_literal_values("job_status", REPORT_STATUSES), fallback_status
            ).alias("report_status"),
            "total_contract",
            size_group("total_contract").alias("size_group"),
            "jtd_work_billed",
            "mtd_work_billed",
            "jtd_payments",
            "jtd_cost",
            F.try_divide("jtd_cost", budget).alias("percent_complete"),
            "supervisor",
            "estimator",
            "ops_status",
            "date_paid",
        )
        .distinct()
    )


def books_job_data(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the small company's jobs with billing, estimates and progress."""
    return build_books_jobs(
        read_source(spark, source_dir, "app_records"),
        FieldOps.read(spark, source_dir),
        settings.as_of,
    )
