"""Compare jobs between field operations and accounting, joining on the exact job number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.operators.joins import skew_join, anti_join
from tallybeam.operators.versions import filter_current_versions
from tallybeam.plans.field_ops.job_records import job_details
from tallybeam.plans.field_ops.views import FieldOps
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source, read_sources
from tallybeam.storage.warehouse import publish

_COMPARED_ROLES = (
    "estimator",
    "supervisor",
    "marketing",
    "coordinator",
    "quality_control",
    "accounting",
)


def find_leads_without_master(details: DataFrame, job_master: DataFrame) -> DataFrame:
    """Return the ``job_details`` rows whose job number matches no current job in any company."""
    current_job_numbers = filter_current_versions(job_master).select(
        F.col("job").alias("job_number")
    )
    return anti_join(details, current_job_numbers, "job_number").select(
        "job_id",
        "job_number",
        "job_name",
        "job_type",
        "status",
        "close_reason",
        "date_added",
        "last_update",
        "division",
        "referral_category",
        "referred_by",
        "loss_address",
        "first_name",
        "last_name",
    )


def compare_staff_names(staff: DataFrame, job_master: DataFrame) -> DataFrame:
    """Join staff names from both systems. Names are not normalized, so spelling differences show up for cleanup."""
    ops_staff = staff.select(
        "job_id",
        "job_number",
        *(F.col(role).alias(f"ops_{role}") for role in _COMPARED_ROLES),
    )
    accounting_staff = filter_current_versions(job_master).select(
        F.col("job").alias("job_number"),
        "cost_account_prefix",
        "estimator",
        "supervisor",
        "marketing",
    )
    return skew_join(ops_staff, accounting_staff, "job_number")


def job_leads(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the leads: field-operations jobs that accounting has not opened."""
    ops_feed, job_master = read_sources(spark, source_dir, "ops_feed", "job_master")
    return publish(
        "prepared/job_leads",
        find_leads_without_master(job_details(ops_feed), job_master),
        settings,
    )


def participant_name_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's staff names from field operations and accounting side by side."""
    return compare_staff_names(
        FieldOps.read(spark, source_dir).staff,
        read_source(spark, source_dir, "job_master"),
    )
