"""Map the small company's invoices to the main receivables schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import invoice_key
from tallybeam.operators.documents import (
    day,
    flatten,
    number,
    parse_object_or_array,
    text,
)
from tallybeam.operators.joins import skew_join
from tallybeam.settings import Settings
from tallybeam.sources.tables import read_source, select_records_by_kind

LINK_FIELDS = {
    "txn_type": text("TxnType"),
    "txn_id": text("TxnID"),
    "ref_number": text("RefNumber"),
    "txn_date": day("TxnDate"),
    "amount": number("Amount"),
}


def build_books_invoices(app_records: DataFrame, company: str) -> DataFrame:
    """Return invoices with their job and invoice key.

    The books application models a job as a sub-customer, so the sub-customer's name identifies the job.
    """
    invoices = select_records_by_kind(app_records, "books_invoice").withColumnsRenamed(
        {"record_id": "invoice", "customer_name": "customer"}
    )
    jobs = (
        select_records_by_kind(app_records, "books_customer")
        .select("full_name", "name")
        .toDF("customer", "job")
    )
    return (
        skew_join(invoices, jobs, "customer")
        .withColumn("dbid", F.lit(company))
        .withColumn("unique_id", invoice_key())
    )


def build_books_invoice_headers(
    app_records: DataFrame, staff: DataFrame, settings: Settings
) -> DataFrame:
    """Return distinct invoice headers with staff from field operations, as the books application has no staff data."""
    headers = build_books_invoices(app_records, settings.books_company).select(
        "dbid",
        "unique_id",
        "job",
        F.upper("customer").alias("customer"),
        F.upper("invoice").alias("invoice"),
        F.col("bill_addr1").alias("name"),
        F.col("bill_addr2").alias("description"),
        F.lit(settings.books_division).alias("cost_account_prefix"),
        F.lit(settings.books_division).alias("gl_prefix"),
    )
    job_staff = staff.select(
        F.col("job_number").alias("job"),
        "supervisor",
        "estimator",
        "coordinator",
        "marketing",
    )
    return skew_join(headers, job_staff, "job").distinct()


def extract_linked_payments(app_records: DataFrame) -> DataFrame:
    """Extract the payments from each invoice's linked transactions.

    The source export encodes a single linked transaction as an object and multiple as an array.
    """
    invoices = select_records_by_kind(app_records, "books_invoice")
    parsed = invoices.select(
        "record_id", parse_object_or_array("linked_txn", LINK_FIELDS).alias("links")
    )
    linked_txns = flatten(parsed, "links", LINK_FIELDS, "txn_index")
    return linked_txns.where(F.col("txn_type") == "ReceivePayment").drop("txn_type")


def books_linked_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the individual payments applied to the small company's invoices."""
    return extract_linked_payments(read_source(spark, source_dir, "app_records"))
