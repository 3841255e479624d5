"""Export job, cost code and project lookup tables to the systems where users charge costs to them.

The lookups are written as CSV files with the target system's column names as headers.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions import is_true
from tallybeam.functions.dates import timestamp_ntz_literal
from tallybeam.functions.text import concat_ws_strict
from tallybeam.operators.versions import filter_current_versions, filter_not_deleted
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source, select_records_by_kind
from tallybeam.storage.warehouse import export

# CSV headers expected by each target system. Unmapped columns, such as internal row IDs, are not exported.
PROCUREMENT_HEADERS = {
    "name": "Name",
    "is_active": "Active",
    "lookup": "Lookup",
    "description": "Description",
    "external_ref_num": "External Ref Num",
    "external_ref_code": "External Ref Code",
    "chart_of_accounts": "Chart of Accounts",
    "parent_external_ref_code": "Parent External Ref Code",
    "is_default": "Default",
    "unique_job": "Unique Job",
    "synced": "Timestamp",
}
PAYROLL_HEADERS = {"project_id": "Project ID", "name": "Name", "status": "Status"}


def _job_label() -> Column:
    return F.concat("description", F.lit(" ("), "job", F.lit(")"))


def build_job_lookup(job_master: DataFrame) -> DataFrame:
    """Build the job lookup. Only jobs in progress are marked active, as purchases cannot be charged to others."""
    return filter_current_versions(job_master).select(
        "version_id",
        _job_label().alias("name"),
        is_true(F.col("status") == "In progress").alias("is_active"),
        F.lit("Job Number").alias("lookup"),
        "description",
        F.col("job").alias("external_ref_num"),
        F.col("job").alias("external_ref_code"),
        F.lit("").alias("chart_of_accounts"),
        F.lit("").alias("parent_external_ref_code"),
        F.lit("No").alias("is_default"),
        "synced",
    )


def build_cost_code_lookup(app_records: DataFrame) -> DataFrame:
    """Build the lookup of all cost codes, including deleted codes and group headings."""
    return select_records_by_kind(app_records, "job_cost_code").select(
        "record_id",
        F.col("description").alias("name"),
        is_true(F.col("status").isin("In progress", "Unstarted")).alias("is_active"),
        F.lit("Job_Number").alias("lookup"),
        F.lit("").alias("description"),
        F.col("cost_code").alias("external_ref_num"),
        concat_ws_strict(" | ", "job", "cost_code").alias("external_ref_code"),
        F.lit("").alias("chart_of_accounts"),
        F.lit("No").alias("is_default"),
        _job_label().alias("unique_job"),
        "synced",
    )


def get_project_changes(app_records: DataFrame, inactive_since: date) -> DataFrame:
    """Return active and recently deactivated projects. Payroll expects project IDs with a trailing dot."""
    status = F.lower("status")
    is_recently_closed = (status == "inactive") & (
        F.col("when_modified") >= timestamp_ntz_literal(inactive_since)
    )
    return (
        filter_not_deleted(select_records_by_kind(app_records, "project"))
        .where((status == "active") | is_recently_closed)
        .select(
            "record_id",
            F.concat("project_id", F.lit(".")).alias("project_id"),
            "name",
            "status",
        )
    )


def _export_lookup(
    export_name: str, df: DataFrame, headers: Mapping[str, str], settings: Settings
) -> DataFrame:
    renamed = df.select(
        *(
            F.col(column).alias(headers[column])
            for column in df.columns
            if column in headers
        )
    )
    export(export_name, renamed, settings, "csv")
    return df


def procurement_job_export(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current jobs in the procurement system's lookup format."""
    jobs = build_job_lookup(read_source(spark, source_dir, "job_master"))
    return _export_lookup("procurement/jobs", jobs, PROCUREMENT_HEADERS, settings)


def procurement_cost_code_export(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export all job cost codes in the procurement system's lookup format."""
    cost_codes = build_cost_code_lookup(read_source(spark, source_dir, "app_records"))
    return _export_lookup(
        "procurement/cost_codes", cost_codes, PROCUREMENT_HEADERS, settings
    )


def payroll_project_export(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the projects that are open for time entry, and those that the payroll system should close."""
    inactive_since = settings.as_of - timedelta(days=settings.inactive_project_days)
    projects = get_project_changes(
        read_source(spark, source_dir, "app_records"), inactive_since
    )
    return _export_lookup("payroll/projects", projects, PAYROLL_HEADERS, settings)
