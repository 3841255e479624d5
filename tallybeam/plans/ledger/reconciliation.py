"""Aggregate reconciliation of job cost against the general ledger (GL)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import base_account, division
from tallybeam.functions.money import cast_to_total_type, total
from tallybeam.operators.checks import reconcile
from tallybeam.operators.versions import filter_not_deleted
from tallybeam.plans.job_cost.postings import read_postings
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.warehouse import publish

# Base number range of the revenue and cost accounts (lower bound inclusive, upper bound exclusive).
JOB_ACCOUNT_RANGE = (4000, 8000)
FIRST_COST_ACCOUNT = 5000

_METRIC_KEYS = (
    "dbid",
    "batch",
    "full_account",
    "job",
    "accounting_date",
    "date_stamp",
    "transaction_desc",
)


def account_number(account_col: str) -> Column:
    return base_account(account_col).try_cast("decimal(13,6)")


def filter_job_account_lines(gl_txn: DataFrame) -> DataFrame:
    """Return non-deleted GL lines on revenue and cost accounts. Non-numeric base accounts are excluded."""
    lower_bound, upper_bound = JOB_ACCOUNT_RANGE
    number = account_number("full_account")
    return (
        filter_not_deleted(gl_txn)
        .withColumnRenamed("account", "full_account")
        .where((number >= lower_bound) & (number < upper_bound))
    )


def aggregate_job_account_activity(gl_txn: DataFrame) -> DataFrame:
    """Aggregate ``filter_job_account_lines`` output into credit, debit and balance totals."""
    return (
        filter_job_account_lines(gl_txn)
        .groupBy(*_METRIC_KEYS)
        .agg(total("credit").alias("credit"), total("debit").alias("debit"))
        .select(
            *_METRIC_KEYS,
            division("full_account").alias("division"),
            base_account("full_account").alias("account"),
            "credit",
            "debit",
            cast_to_total_type(F.col("credit") + F.col("debit")).alias("balance"),
        )
    )


def reconcile_job_cost(postings: DataFrame, gl_activity: DataFrame) -> DataFrame:
    """Reconcile job-cost postings with GL activity by company, batch, account and month.

    The GL balance is negated for all accounts. Matching revenue therefore shows no variance,
    while matching cost shows a variance of twice its amount.
    """

    def with_period_and_amount(df: DataFrame, amount: Column) -> DataFrame:
        accounting_date = F.col("accounting_date")
        return df.withColumns(
            {
                "year": F.year(accounting_date),
                "month": F.month(accounting_date),
                "amount": amount,
            }
        )

    ledgers = {
        "jc": with_period_and_amount(postings, F.col("amount")),
        "gl": with_period_and_amount(gl_activity, -F.col("balance")),
    }
    return reconcile(ledgers, ["dbid", "batch", "full_account", "year", "month"])


def job_gl_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return GL credits, debits and balance on revenue and cost accounts, per job, batch and day."""
    return aggregate_job_account_activity(read_source(spark, source_dir, "gl_txn"))


def gl_job_cost_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the variances between job cost and the general ledger."""
    variances = reconcile_job_cost(
        read_postings(spark, source_dir), job_gl_metrics(spark, source_dir)
    )
    return publish("prepared/gl_job_cost_reconciliation", variances, settings)
