"""Cross-ledger audits for incompletely posted invoices and orphaned references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions import is_true
from tallybeam.functions.money import coalesce_zero, sum_or_zero
from tallybeam.operators.joins import skew_join
from tallybeam.operators.versions import filter_not_deleted
from tallybeam.plans.job_cost.postings import (
    BILLING_TYPE,
    is_transaction_type,
    read_postings,
)
from tallybeam.plans.ledger.reconciliation import job_gl_metrics
from tallybeam.plans.receivables.invoices import ISSUING_TYPES
from tallybeam.sources.tables import read_source, read_sources

_INVOICE_KEYS = ("dbid", "job", "invoice")
_LEDGER_LINE_KEYS = ("dbid", "job", "batch", "full_account", "accounting_date")


def audit_invoices(
    ar_txn: DataFrame, postings: DataFrame, ledger_activity: DataFrame
) -> DataFrame:
    """Return one row per job invoice in receivables or job cost, with the first check it fails, if any.

    A billing is in the ledger if a ledger line matches its company, job, batch, account and date. Ledger lines
    aggregate several billings, so their amounts are not compared. Receivables and job cost are unioned and
    aggregated in a single shuffle.
    """
    issued_invoices = filter_not_deleted(ar_txn).where(
        F.col("transaction_type").isin(*ISSUING_TYPES)
    )
    ledger_lines = ledger_activity.select(
        *_LEDGER_LINE_KEYS, F.lit(True).alias("in_ledger")
    ).distinct()
    billings = skew_join(
        postings.where(is_transaction_type(BILLING_TYPE)),
        ledger_lines,
        _LEDGER_LINE_KEYS,
    )
    line_columns = (*_INVOICE_KEYS, "amount", "accounting_date")
    combined_lines = billings.select(
        *line_columns, F.lit("jc").alias("side"), "in_ledger"
    ).union(issued_invoices.select(*line_columns, F.lit("ar"), F.lit(True)))

    def build_aggregations(side: str) -> list[Column]:
        matches_side = F.col("side") == side
        return [
            F.count_if(matches_side).alias(f"{side}_lines"),
            sum_or_zero(F.when(matches_side, F.col("amount"))).alias(f"{side}_amount"),
            F.min(F.when(matches_side, F.col("accounting_date"))).alias(f"{side}_date"),
        ]

    finding = (
        F.when(F.col("jc_lines") == 0, "not in job cost")
        .when(F.col("ar_lines") == 0, "not in receivables")
        .when(F.col("ar_amount") != F.col("jc_amount"), "amount differs")
        .when(~F.col("ar_date").eqNullSafe(F.col("jc_date")), "date differs")
        .when(F.col("lines_not_in_ledger") > 0, "not in ledger")
        .otherwise("agrees")
    )
    return (
        combined_lines.where(F.isnotnull("job"))
        .groupBy(*_INVOICE_KEYS)
        .agg(
            *build_aggregations("ar"),
            *build_aggregations("jc"),
            F.count_if(F.isnull("in_ledger")).alias("lines_not_in_ledger"),
        )
        .withColumn("finding", finding)
    )


def find_orphans(references: DataFrame, master_records: DataFrame) -> DataFrame:
    """Find keys with no current master record in their company, with the most likely ``cause`` and total amount.

    ``references`` has ``link``, ``dbid``, ``key_value`` and ``amount``; null and empty keys are ignored.
    ``master_records`` has ``dbid``, ``key_value`` and ``is_current``. Both are reduced to one row per key
    before any join.
    """
    referenced_keys = references.where(F.col("key_value") != "").groupBy(
        "link", "dbid", "key_value"
    )
    referenced_keys = referenced_keys.agg(
        F.count("*").alias("row_count"), sum_or_zero("amount").alias("amount")
    )
    master_keys = master_records.groupBy("dbid", "key_value").agg(
        is_true(F.bool_or("is_current")).alias("is_current")
    )
    orphans = referenced_keys.join(master_keys, ["dbid", "key_value"], "left").where(
        ~is_true(F.col("is_current"))
    )

    current_records = master_records.where("is_current")
    exact_keys = current_records.select(
        "key_value", F.lit("other company").alias("same")
    ).distinct()
    uppercase_keys = current_records.select(
        F.upper("key_value").alias("upper"), F.lit("case differs").alias("near")
    ).distinct()
    cause = F.coalesce(
        F.when(F.isnotnull("is_current"), "retired"), "same", "near", F.lit("unknown")
    )
    return (
        orphans.join(exact_keys, "key_value", "left")
        .withColumn("upper", F.upper("key_value"))
        .join(uppercase_keys, "upper", "left")
        .select(
            "link", "dbid", "key_value", cause.alias("cause"), "row_count", "amount"
        )
    )


def invoice_posting_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each job invoice from receivables through job cost to the ledger and report the first discrepancy."""
    ar_txn = read_source(spark, source_dir, "ar_txn")
    return audit_invoices(
        ar_txn, read_postings(spark, source_dir), job_gl_metrics(spark, source_dir)
    )


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report referenced jobs and customers with no current record in the posting's company, with total amounts."""

    def read_references(table: str, foreign_key: str) -> DataFrame:
        amount = (
            coalesce_zero("debit") + coalesce_zero("credit")
            if table == "gl_txn"
            else F.col("amount")
        )
        df = filter_not_deleted(read_source(spark, source_dir, table))
        return df.select(
            F.lit(f"{table}.{foreign_key}"), "dbid", foreign_key, amount
        ).toDF("link", "dbid", "key_value", "amount")

    job_master, ar_customer = read_sources(
        spark, source_dir, "job_master", "ar_customer"
    )
    jobs = job_master.select("dbid", "job", "active").toDF(
        "dbid", "key_value", "is_current"
    )
    customers = ar_customer.select("dbid", "customer", ~F.col("deleted")).toDF(
        *jobs.columns
    )
    job_references = reduce(
        DataFrame.union,
        (
            read_references(table, "job")
            for table in ("job_cost_txn", "gl_txn", "ar_txn")
        ),
    )
    return find_orphans(job_references, jobs).union(
        find_orphans(read_references("ar_txn", "customer"), customers)
    )
