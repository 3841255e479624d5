"""General ledger (GL) lines and accounts, and audit views for the watched cost account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import base_account, division
from tallybeam.functions.money import coalesce_zero, sum_or_zero
from tallybeam.operators.joins import skew_join
from tallybeam.operators.versions import (
    filter_current_versions,
    get_latest_versions,
    filter_not_deleted,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source, read_sources
from tallybeam.storage.warehouse import publish


def get_company_lines(gl_txn: DataFrame, company: str) -> DataFrame:
    return (
        filter_not_deleted(gl_txn)
        .where(F.col("dbid") == company)
        .select(
            "row_id",
            "dbid",
            "batch",
            "run_number",
            "account",
            division("account").alias("division"),
            base_account("account").alias("gl_account"),
            "job",
            "accounting_date",
            "debit",
            "credit",
            "transaction_desc",
            "application_of_origin",
            "date_stamp",
        )
    )


def get_accounts_in_use(lines: DataFrame) -> DataFrame:
    """Derive the chart of accounts from ``get_company_lines`` output, with each account's activity."""
    return (
        lines.where(F.isnotnull("account"))
        .groupBy("account", "division", "gl_account")
        .agg(
            F.min("accounting_date").alias("first_posting"),
            F.max("accounting_date").alias("last_posting"),
            F.count("*").alias("line_count"),
            sum_or_zero(coalesce_zero("debit") + coalesce_zero("credit")).alias(
                "balance"
            ),
        )
    )


def _build_audit_lines(
    gl_txn: DataFrame, job_master: DataFrame, company: str
) -> DataFrame:
    """Return a company's GL lines with job descriptions. Deleted lines are kept, as they may explain a variance."""
    company_filter = F.col("dbid") == company
    jobs = get_latest_versions(
        filter_current_versions(job_master).where(company_filter), ["job"], "version_id"
    )
    lines = gl_txn.where(company_filter).select(
        "row_id",
        "account",
        division("account").alias("division"),
        base_account("account").alias("account_number"),
        "accounting_date",
        "run_number",
        "batch",
        "job",
        "debit",
        "credit",
        "transaction_desc",
    )
    return skew_join(
        lines, jobs.select("job", F.col("description").alias("job_desc")), "job"
    )


def get_watched_account_lines(
    gl_txn: DataFrame,
    job_master: DataFrame,
    job_cost_txn: DataFrame,
    settings: Settings,
) -> DataFrame:
    watched_lines = gl_txn.where(F.col("account").endswith(settings.watched_account))
    batch_dates = job_cost_txn.groupBy("job", "batch").agg(
        F.max("transaction_date").alias("transaction_date")
    )
    return skew_join(
        _build_audit_lines(watched_lines, job_master, settings.ledger_company),
        batch_dates,
        ["job", "batch"],
    )


def get_other_account_lines(
    gl_txn: DataFrame, job_master: DataFrame, settings: Settings
) -> DataFrame:
    """Return GL lines outside the watched account that have both a run number and a batch.

    Each such line already shows that its run and batch post to other accounts, so a filter is enough.
    """
    other_lines = gl_txn.where(~F.col("account").endswith(settings.watched_account))
    return _build_audit_lines(
        other_lines.dropna(subset=["run_number", "batch"]),
        job_master,
        settings.ledger_company,
    )


def get_closed_periods(
    gl_txn: DataFrame, accrual_account: str, *group_cols: str
) -> DataFrame:
    """Return the last closed period per group.

    The month of the latest accrual posting is still open, so the previous month is treated as closed.
    """
    return (
        gl_txn.where(F.col("account").endswith(accrual_account))
        .withColumn("division", division("account"))
        .groupBy(*group_cols)
        .agg(F.max("accounting_date").alias("last_posting"))
        .withColumn("period_ending_date", F.last_day(F.add_months("last_posting", -1)))
    )


def gl_company_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one company's GL lines with their account segments."""
    lines = get_company_lines(
        read_source(spark, source_dir, "gl_txn"), settings.ledger_company
    )
    return publish("prepared/gl_company_lines", lines, settings)


def gl_company_accounts(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accounts that one company posts to, with their segments, posting date range and balance."""
    return get_accounts_in_use(
        get_company_lines(
            read_source(spark, source_dir, "gl_txn"), settings.ledger_company
        )
    )


def gl_single_account_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the watched cost account's GL lines, with the latest job-cost date for their job and batch."""
    return get_watched_account_lines(
        *read_sources(spark, source_dir, "gl_txn", "job_master", "job_cost_txn"),
        settings,
    )


def gl_other_account_runs(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return GL lines outside the watched cost account that belong to a posting run and a batch."""
    return get_other_account_lines(
        *read_sources(spark, source_dir, "gl_txn", "job_master"), settings
    )


def last_closed_period(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last closed accounting period, derived from the latest posting to the accrual account."""
    return get_closed_periods(
        read_source(spark, source_dir, "gl_txn"), settings.accrual_account
    )


def division_closed_periods(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last closed period per company and division, to show which are behind on the month-end close."""
    return get_closed_periods(
        read_source(spark, source_dir, "gl_txn"),
        settings.accrual_account,
        "dbid",
        "division",
    )
