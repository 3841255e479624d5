"""Cash receipts: collections, the bank register, and receivables aggregated for the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import base_account, division
from tallybeam.functions.money import total
from tallybeam.operators.versions import filter_not_deleted
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source, select_records_by_kind
from tallybeam.storage.warehouse import publish


def filter_collections(ar_activity: DataFrame) -> DataFrame:
    """Return non-deleted activities that specify a payment method."""
    return (
        filter_not_deleted(ar_activity)
        .where(F.col("cash_receipt_type") != "Not Used")
        .drop("deleted")
    )


def build_bank_register(app_records: DataFrame) -> DataFrame:
    """Return all cash entries, including voided ones. Deposit IDs have a division prefix, as account codes do."""
    return select_records_by_kind(app_records, "cash_entry").select(
        "record_id",
        "bank_account",
        "deposit_id",
        division("deposit_id").alias("prefix"),
        "entry_type",
        "accounting_date",
        "addition",
        "subtraction",
        "reconciliation_status",
        "cleared_date",
        "voided",
    )


def aggregate_for_ledger(ar_txn: DataFrame) -> DataFrame:
    totals = (
        filter_not_deleted(ar_txn)
        .groupBy(
            "dbid",
            "accounting_date",
            F.col("credit_account").alias("full_account"),
            "batch",
            "batch_source",
            "job",
            "amount_type",
            "transaction_type",
            "invoice",
            "application_of_origin",
        )
        .agg(total("amount").alias("amount"))
    )
    return totals.select(
        *totals.drop("amount").columns,
        F.year("accounting_date").alias("year"),
        F.month("accounting_date").alias("month"),
        division("full_account").alias("division"),
        base_account("full_account").alias("account"),
        "amount",
    )


def collections_activity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the receivable activities that are actual collections."""
    return publish(
        "raw/collections_activity",
        filter_collections(read_source(spark, source_dir, "ar_activity")),
        settings,
    )


def cash_deposit_register(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the bank register with the division of each deposit."""
    register = build_bank_register(read_source(spark, source_dir, "app_records"))
    return publish("prepared/cash_deposit_register", register, settings)


def receivable_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate receivable amounts by date, account and batch for reconciliation with the general ledger."""
    return aggregate_for_ledger(read_source(spark, source_dir, "ar_txn"))
