"""Payroll lines, with the cost centre parsed from their account string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import month_start
from tallybeam.functions.text import head, map_literal_values
from tallybeam.operators.checks import reconcile
from tallybeam.plans.job_cost.postings import (
    LABOUR_TYPE,
    is_transaction_type,
    read_postings,
)
from tallybeam.plans.uploads import load_sheet
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.sheets import ParsedFeed
from tallybeam.sources.tables import read_source

# Keyed by the letter that follows the division in a payroll account.
EMPLOYEE_TYPES = {"A": "Admin", "F": "Field", "P": "Production"}
# Placeholder values that payroll uses for a missing division.
_NO_DIVISION = ("0", "-")


def decode_payroll(accepted: DataFrame) -> DataFrame:
    """Split accounts such as ``99-14A/L14/22-04-14700.`` into division, staff type, location and job.

    Dots are stray wherever they appear. The fourth character of a payroll id is no part of the
    employee's id in other systems.
    """
    account_segments = F.split(F.replace("account", F.lit(".")), "/")
    cost_centre, location, job = (F.get("pieces", index) for index in range(3))
    division = head(cost_centre, 5)
    type_code = F.substring(cost_centre, 6, 1)
    return accepted.withColumn("pieces", account_segments).select(
        "file_name",
        "line_no",
        F.overlay("id", F.lit(""), 4, 1).alias("employee_id"),
        "employee_name",
        "date_worked",
        "pay_code",
        "hours",
        "hourly_rate",
        "wages",
        "account",
        F.when(division.isin(*_NO_DIVISION), "").otherwise(division).alias("prefix"),
        type_code.alias("type_code"),
        F.coalesce(map_literal_values(type_code, EMPLOYEE_TYPES), F.lit("N/A")).alias(
            "employee_type"
        ),
        head(location, 3).alias("location"),
        head(job, 11).alias("job_number"),
        "comments",
    )


def reconcile_labour(payroll: DataFrame, postings: DataFrame) -> DataFrame:
    """Reconcile wages against posted labour cost by job and month worked."""
    wages = payroll.select("job_number", month_start("date_worked"), "wages")
    labour_costs = postings.where(is_transaction_type(LABOUR_TYPE)).select(
        "job", month_start("transaction_date"), "amount"
    )
    keys = ("job", "month")
    return reconcile(
        {
            "payroll": wages.toDF(*keys, "amount"),
            "jc": labour_costs.toDF(*keys, "amount"),
        },
        keys,
    )


def payroll_decoded(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the lines of all payroll files with their parsed division, employee type, location and job."""
    sheet_lines = read_source(spark, source_dir, "sheet_lines")
    return load_sheet(
        sheet_lines, "payroll", decode_payroll, "raw/payroll_decoded", settings
    )


def payroll_job_cost_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile payroll with job cost to find unposted wages and labour cost without matching wages."""
    payroll = decode_payroll(
        ParsedFeed.parse(
            read_source(spark, source_dir, "sheet_lines"), "payroll"
        ).accepted
    )
    return reconcile_labour(payroll, read_postings(spark, source_dir))
