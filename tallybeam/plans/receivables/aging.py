"""Receivables aging: billed, received and adjusted amounts and dates for each customer invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import cast_to_total_type, total
from tallybeam.operators.joins import skew_join, salted_join
from tallybeam.operators.versions import filter_current_versions, filter_not_deleted
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_sources
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import publish

# Transaction types included in the report, keyed by output column prefix, followed by the excluded types.
REPORTED_TYPES = {
    "issued": "Issued invoice",
    "receipt": "Cash receipt",
    "receipt_adj": "Cash recpt adjustmnt",
    "invoice_adj": "Invoice adjustment",
}
IGNORED_TYPES = ("Invoice", "Stored materials", "NSF bank charge", "Finance charge")

_ACTIVITY_KEY = (
    "customer",
    "status_type",
    "status_date",
    "status_seq",
    "transaction_type",
)
_LINE_KEY = (
    "customer",
    "job",
    "due_date",
    "status_type",
    "status_date",
    "sequence_no",
    "accounting_date",
    "invoice_date",
    "transaction_type",
)


def _count_by_key(df: DataFrame, count_column: str, *key_columns: str) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.count("*").alias(count_column))


def _aggregate_invoice_totals(ar_txn: DataFrame, ar_activity: DataFrame) -> DataFrame:
    """Aggregate amounts and latest dates by customer, invoice, job and due date.

    Lines with the same ``_LINE_KEY`` but different invoice numbers are merged under the smallest invoice number.
    """
    transactions = filter_not_deleted(ar_txn).where(
        (F.col("customer") != "") & ~F.col("transaction_type").isin(*IGNORED_TYPES)
    )
    activities = filter_not_deleted(ar_activity).withColumnRenamed(
        "activity_type", "transaction_type"
    )
    lines = (
        skew_join(
            transactions,
            _count_by_key(activities, "activities", *_ACTIVITY_KEY, "invoice_date"),
            _ACTIVITY_KEY,
            "inner",
        )
        .groupBy(*_LINE_KEY)
        .agg(
            F.min("invoice").alias("invoice"),
            total(F.col("amount") * F.col("activities")).alias("amount"),
        )
    )

    def get_value_for_type(prefix: str, column_name: str) -> Column:
        return F.when(
            F.col("transaction_type") == REPORTED_TYPES[prefix], F.col(column_name)
        )

    return lines.groupBy("customer", "invoice", "job", "due_date").agg(
        *(
            total(get_value_for_type(prefix, "amount")).alias(f"{prefix}_amount")
            for prefix in REPORTED_TYPES
        ),
        *(
            F.max(get_value_for_type(prefix, "accounting_date")).alias(f"{prefix}_date")
            for prefix in REPORTED_TYPES
        ),
    )


def age_receivables(
    ar_txn: DataFrame,
    ar_activity: DataFrame,
    ar_customer: DataFrame,
    job_master: DataFrame,
) -> DataFrame:
    """Build the receivables aging table.

    Company is not part of the join keys, and a transaction counts once for every activity, customer and job
    row that it matches. Amounts are multiplied by the match counts instead of fanning out rows. An invoice with
    several jobs or due dates yields the cross product of its amount rows and date rows.
    """
    customer_counts = _count_by_key(
        filter_not_deleted(ar_customer), "customers", "customer", "name", "telephone"
    )
    job_counts = _count_by_key(
        filter_current_versions(job_master), "jobs", "job", "description"
    )
    totals = _aggregate_invoice_totals(ar_txn, ar_activity)
    enriched_totals = materialize(
        skew_join(
            skew_join(totals, job_counts, "job", "inner"),
            customer_counts,
            "customer",
            "inner",
        )
    )

    match_count = F.col("customers") * F.col("jobs")
    amounts = enriched_totals.select(
        "customer",
        "name",
        "telephone",
        "invoice",
        "job",
        "description",
        "due_date",
        *(
            cast_to_total_type(F.col(f"{prefix}_amount") * match_count).alias(
                f"{prefix}_amount"
            )
            for prefix in REPORTED_TYPES
        ),
    )
    dates = enriched_totals.select(
        "customer", "invoice", *(f"{prefix}_date" for prefix in REPORTED_TYPES)
    )
    return salted_join(amounts, dates, ["customer", "invoice"])


def receivable_aging(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each customer invoice's billed, received and adjusted amounts with their latest dates."""
    tables = read_sources(
        spark, source_dir, "ar_txn", "ar_activity", "ar_customer", "job_master"
    )
    return publish("raw/receivable_aging", age_receivables(*tables), settings)
