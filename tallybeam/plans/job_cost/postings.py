"""Cleaned job-cost postings and aggregates derived solely from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import base_account, cost_code_key, division, is_postable
from tallybeam.functions.money import coalesce_zero
from tallybeam.operators.reshape import concat_sorted_distinct
from tallybeam.operators.versions import filter_not_deleted
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.warehouse import publish

# Transaction types of postings.
LABOUR_TYPE = "PR cost"
COST_TYPES = ("AP cost", "JC cost", LABOUR_TYPE)
CONTRACT_TYPES = (
    "Scheduled value",
    "Aprvd schdl val chng",
    "Pndng schd val chg 2",
    "Pndng schdl val chng",
)
BILLING_TYPE = "Work billed"
PROGRESS_TYPE = "Percent complete"

# 2^14 buckets per sketch give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def is_transaction_type(*transaction_types: str) -> Column:
    return F.col("transaction_type").isin(*transaction_types)


def filter_valid_postings(job_cost_txn: DataFrame) -> DataFrame:
    """Return non-deleted postings with postable cost codes.

    Duplicate postings are retained because they are in the ledger, and reports must reconcile with it.
    """
    return filter_not_deleted(job_cost_txn).where(is_postable("cost_code"))


def clean_postings(job_cost_txn: DataFrame) -> DataFrame:
    """Return valid postings with their cost-code key and account segments."""
    account = F.coalesce("credit_account", "debit_account")
    return filter_valid_postings(job_cost_txn).select(
        "row_id",
        "dbid",
        "job",
        "cost_code",
        cost_code_key("job", "cost_code").alias("jc_key"),
        "category",
        "transaction_type",
        "transaction_date",
        "accounting_date",
        "amount",
        account.alias("full_account"),
        division(account).alias("division"),
        base_account(account).alias("account"),
        "batch",
        "invoice",
        "vendor",
        "description",
        "date_stamp",
        "time_stamp",
        "operator_stamp",
    )


def posting_partition() -> Column:
    """Return the accounting-year expression used to partition published postings."""
    return F.year("accounting_date")


def read_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_postings(read_source(spark, source_dir, "job_cost_txn"))


def list_vendors(postings: DataFrame) -> DataFrame:
    """Concatenate each job's distinct vendors in code point order, with no limit on their number."""
    return concat_sorted_distinct(postings.where(F.isnotnull("job")), ["job"], "vendor")


def count_division_activity(postings: DataFrame) -> DataFrame:
    """Count cost lines and estimate distinct jobs and vendor invoices by division and year, with rollup totals.

    HyperLogLog sketches are built once from the postings and merged for the totals, so a job spanning
    multiple years or divisions is counted only once in each total.
    """
    has_invoice = F.isnotnull("vendor") & F.isnotnull("invoice")
    sketches = (
        postings.where(is_transaction_type(*COST_TYPES))
        .dropna(subset=["division", "accounting_date"])
        .groupBy("division", F.year("accounting_date").alias("year"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(
                F.when(F.isnotnull("job"), F.xxhash64("job")), _HLL_LG_CONFIG_K
            ).alias("jobs"),
            F.hll_sketch_agg(
                F.when(has_invoice, F.xxhash64("vendor", "invoice")), _HLL_LG_CONFIG_K
            ).alias("invoices"),
        )
    )
    rollup_aggs = (
        coalesce_zero(F.sum("lines")).alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("job_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("invoice_estimate"),
    )
    by_division = sketches.groupingSets(
        [("division", "year"), ("division",)], "division", "year"
    ).agg(*rollup_aggs)
    return by_division.unionByName(sketches.agg(*rollup_aggs), allowMissingColumns=True)


def job_cost_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the cleaned job-cost postings, the base table for most cost and revenue reports."""
    return publish(
        "raw/job_cost_lines",
        read_postings(spark, source_dir),
        settings,
        posting_partition(),
    )


def job_vendor_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's distinct vendors as a sorted, comma-separated string."""
    return list_vendors(read_postings(spark, source_dir))


def division_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate job and vendor invoice counts by division and year, with subtotals and a grand total."""
    return count_division_activity(read_postings(spark, source_dir))
