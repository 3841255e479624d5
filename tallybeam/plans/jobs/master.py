"""Reporting columns for current jobs, derived from the job master only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import job_serial, job_type_number, job_year
from tallybeam.functions.money import cast_to_total_type, size_group
from tallybeam.operators.joins import skew_join
from tallybeam.operators.versions import filter_current_versions
from tallybeam.sources.tables import read_source

EMERGENCY_TYPE = "02"
REBUILD_TYPE = "04"
CONVERTED = "Converted"
_NOT_APPLICABLE = "n/a"


def report_status() -> Column:
    """Return the accounting status, with open jobs split into work in progress (WIP) and complete."""
    return (
        F.when(F.col("status").isin("Unstarted", "Closed"), F.col("status"))
        .when(F.col("job_complete") != "0", "Complete")
        .otherwise("WIP")
    )


def total_contract() -> Column:
    """Return the contract amount plus requested changes, falling back to ``size`` when the contract is zero."""
    contract = F.col("revised_contract_amount")
    return cast_to_total_type(
        F.when(contract == 0, F.col("size")).otherwise(contract)
        + F.col("co_request_contract_changes")
    )


def _key_date(status: Column) -> Column:
    """Return the date on which the job reached its reporting status."""
    start_date = F.coalesce(
        F.greatest("actual_start_date", "revised_start_date"), "estimated_start_date"
    )
    return (
        F.when(status == "WIP", start_date)
        .when(status == "Complete", F.col("revised_comp_date"))
        .when(
            status == "Closed", F.coalesce("actual_complete_date", "revised_comp_date")
        )
    )


def active_jobs(job_master: DataFrame) -> DataFrame:
    """Return the current version of each job, with all source columns and the derived reporting columns."""
    return filter_current_versions(job_master).withColumns(
        {
            "report_status": report_status(),
            "total_contract": total_contract(),
            "new_date": _key_date(report_status()),
            "production_cycle": F.datediff("revised_comp_date", "revised_start_date"),
            "job_type_number": job_type_number("job"),
            "size_group": size_group(total_contract()),
        }
    )


def read_active_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_jobs(read_source(spark, source_dir, "job_master"))


def with_rebuild_matching(jobs: DataFrame) -> DataFrame:
    """Flag emergency jobs that converted to a rebuild, matching on year and serial number.

    All other job types share the hot key "n/a", whose count is partially aggregated before the shuffle.
    """
    is_paired_type = F.col("job_type").isin(EMERGENCY_TYPE, REBUILD_TYPE)
    match_key = F.when(
        is_paired_type, F.concat(job_year("job"), job_serial("job"))
    ).otherwise(_NOT_APPLICABLE)
    keyed_jobs = jobs.withColumn("job_matching", match_key)
    match_counts = keyed_jobs.groupBy("job_matching").agg(
        F.count("*").alias("job_match_count")
    )
    conversion = (
        F.when(F.col("job_type") != EMERGENCY_TYPE, _NOT_APPLICABLE)
        .when(F.col("job_match_count") > 1, CONVERTED)
        .otherwise("Not Converted")
    )
    return skew_join(keyed_jobs, match_counts, "job_matching").withColumn(
        "rebuild_conversion", conversion
    )


def current_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current jobs with their reporting status, total contract, key date and size group."""
    return read_active_jobs(spark, source_dir).select(
        "version_id",
        "dbid",
        "job",
        "description",
        "ar_customer",
        "cost_account_prefix",
        "size",
        "revised_comp_date",
        "actual_complete_date",
        "date_stamp",
        "jtd_cost",
        "jtd_work_billed",
        "jtd_payments",
        "report_status",
        "total_contract",
        "new_date",
        "production_cycle",
        "job_type_number",
        "size_group",
    )


def job_rebuild_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's emergency-to-rebuild conversion status, inferred from job numbers."""
    return with_rebuild_matching(
        read_active_jobs(spark, source_dir).select(
            "version_id", "dbid", "job", "job_type"
        )
    )
