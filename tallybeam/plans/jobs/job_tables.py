"""Job reporting tables: accounting jobs enriched with data from the other systems.

A job with several matches gets one row per match. Every lookup is deduplicated before the join,
so duplicate source records cause no fan-out and the wide result needs no deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybeam.functions import is_true
from tallybeam.operators.joins import skew_join
from tallybeam.operators.reshape import union_feeds
from tallybeam.operators.versions import get_latest_versions
from tallybeam.plans.books.jobs import build_books_jobs
from tallybeam.plans.field_ops.views import FieldOps
from tallybeam.plans.jobs.cost_rates import with_cost_rates
from tallybeam.plans.jobs.history import get_jobs_last_sunday
from tallybeam.plans.jobs.master import active_jobs, with_rebuild_matching
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source, read_sources
from tallybeam.storage.warehouse import publish

ALL_COMPANIES_SCHEMA = """
    dbid string, job string, description string, customer_name string, cost_account_prefix string,
    report_status string, total_contract decimal(28,2), size_group string, jtd_cost decimal(18,2),
    jtd_work_billed decimal(28,2), jtd_payments decimal(28,2), ops_status string, date_paid date,
    rebuild_conversion string, cost_rate decimal(9,4), prev_report_status string,
    prev_total_contract decimal(28,2), prev_jtd_cost decimal(18,2), prev_jtd_work_billed decimal(18,2)"""

_JOB_COLUMNS = (
    "version_id",
    "dbid",
    "job",
    "description",
    "cost_account_prefix",
    "report_status",
    "total_contract",
    "size_group",
    "jtd_cost",
    "jtd_work_billed",
    "jtd_payments",
    "rebuild_conversion",
)
_LAST_WEEK_COLUMNS = (
    "report_status",
    "total_contract",
    "jtd_cost",
    "jtd_work_billed",
    "job_complete",
    "revised_comp_date",
    "actual_complete_date",
    "estimated_cost_override",
    "percent_complete",
)


def _get_insurers(outside_parties: DataFrame) -> DataFrame:
    """Return each job's carriers and third-party administrator. Jobs with no carrier keep one null-carrier row."""
    is_carrier = is_true(F.col("relationship_type") == "InsuranceCompany")
    job_window = Window.partitionBy("job_id")
    return (
        outside_parties.select(
            "job_id",
            F.when(is_carrier, F.col("company_name")).alias("carrier_name"),
            F.max("tpa_company_name").over(job_window).alias("tpa_company_name"),
            (is_carrier | ~F.bool_or(is_carrier).over(job_window)).alias("is_shown"),
        )
        .where("is_shown")
        .drop("is_shown")
        .distinct()
    )


def _get_latest_ops_status(ops: FieldOps) -> DataFrame:
    """Return the most recently updated field-operations records for each job number."""
    records = ops.records.select(
        F.col("job_number").alias("job"),
        "job_id",
        "last_update",
        "date_added",
        F.col("status").alias("ops_status"),
        "provider_loss_category",
        "referral_category",
    )
    return get_latest_versions(records, ["job"], "last_update").drop("last_update")


def enrich_jobs(job_master: DataFrame, ops: FieldOps) -> DataFrame:
    """Enrich current jobs with status, insurers, estimates and milestones from field operations."""
    ops_details = (
        _get_latest_ops_status(ops)
        .distinct()
        .join(_get_insurers(ops.outside_parties), "job_id", "left")
        .join(
            ops.summaries.select("job_id", "total_estimates").distinct(),
            "job_id",
            "left",
        )
        .join(ops.latest_dates, "job_id", "left")
    )
    jobs = with_rebuild_matching(active_jobs(job_master)).select(
        *_JOB_COLUMNS, "new_date"
    )
    return skew_join(jobs, ops_details, "job")


def compare_with_last_week(
    job_master: DataFrame,
    ar_customer: DataFrame,
    cost_rate_bands: DataFrame,
    ops: FieldOps,
    settings: Settings,
) -> DataFrame:
    """Return current jobs with field-operations status, customer name, cost rate and last Sunday's metrics.

    Customers are joined on code alone, so a code shared by two companies yields a row for each name.
    """
    statuses = (
        _get_latest_ops_status(ops).select("job", "job_id", "ops_status").distinct()
    )
    ops_details = statuses.join(ops.latest_dates, "job_id", "left").select(
        "job", "ops_status", "date_paid"
    )
    customer_names = ar_customer.select(
        F.col("customer").alias("ar_customer"), F.col("name").alias("customer_name")
    )
    last_week = get_jobs_last_sunday(job_master, settings.as_of).select(
        "dbid",
        "job",
        *(F.col(name).alias(f"prev_{name}") for name in _LAST_WEEK_COLUMNS),
    )
    jobs = with_cost_rates(
        with_rebuild_matching(active_jobs(job_master)),
        cost_rate_bands,
        settings.cost_rates,
    )
    jobs = skew_join(jobs, ops_details, "job")
    jobs = skew_join(jobs, customer_names.distinct(), "ar_customer")
    this_week = jobs.select(
        *_JOB_COLUMNS, "ops_status", "date_paid", "customer_name", "cost_rate"
    )
    return skew_join(this_week, last_week.distinct(), ["job", "dbid"])


def union_company_jobs(
    main_jobs: DataFrame, small_company_jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Union both job feeds under one validated schema, without deduplicating."""
    with_division = small_company_jobs.withColumn(
        "cost_account_prefix", F.lit(settings.books_division)
    )
    return union_feeds(ALL_COMPANIES_SCHEMA, main_jobs, with_division)


def read_week_over_week(
    spark: SparkSession, source_dir: str, ops: FieldOps, settings: Settings
) -> DataFrame:
    tables = read_sources(
        spark, source_dir, "job_master", "ar_customer", "cost_rate_bands"
    )
    return compare_with_last_week(*tables, ops, settings)


def read_all_jobs(
    spark: SparkSession, source_dir: str, ops: FieldOps, settings: Settings
) -> DataFrame:
    small_company_jobs = build_books_jobs(
        read_source(spark, source_dir, "app_records"), ops, settings.as_of
    )
    return union_company_jobs(
        read_week_over_week(spark, source_dir, ops, settings),
        small_company_jobs,
        settings,
    )


def job_data(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the main job table: accounting jobs with field-operations status, carrier, estimates and milestones."""
    jobs = enrich_jobs(
        read_source(spark, source_dir, "job_master"), FieldOps.read(spark, source_dir)
    )
    return publish("raw/job_data", jobs, settings)


def job_week_over_week(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the prepared job table, which compares current metrics with last Sunday's."""
    jobs = read_week_over_week(
        spark, source_dir, FieldOps.read(spark, source_dir), settings
    )
    return publish("prepared/job_week_over_week", jobs, settings)


def job_data_all_companies(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one job table covering all companies and accounting systems."""
    ops = FieldOps.read(spark, source_dir)
    ops.store("records", "latest_dates")
    return publish(
        "prepared/job_data_all_companies",
        read_all_jobs(spark, source_dir, ops, settings),
        settings,
    )
