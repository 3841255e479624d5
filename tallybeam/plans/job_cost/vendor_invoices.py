"""Cost lines from scanned vendor invoices.

The approval system versions three record types per invoice: the scan, its header, and the distributions
that allocate it to jobs and cost codes. An invoice does not appear in job cost until its scan is posted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions import is_true
from tallybeam.functions.dates import previous_sunday
from tallybeam.functions.money import coalesce_zero, total
from tallybeam.operators.joins import skew_join
from tallybeam.operators.overlaps import interval_join, overlap_join
from tallybeam.operators.versions import filter_current_versions, snapshot_as_of
from tallybeam.plans.job_cost.postings import (
    BILLING_TYPE,
    is_transaction_type,
    read_postings,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import Warehouse, publish

_SCAN_COLUMNS = ("inserted_by", "deleted", "inserted_in_ap")
_HEADER_COLUMNS = (
    "vendor",
    "invoice",
    "description",
    "invoice_date",
    "accounting_date",
)
_DISTRIBUTION_COLUMNS = ("job", "cost_code", "category", "expense_account", "amount")


def _is_open() -> Column:
    return (F.col("deleted") == 0) & (F.col("inserted_in_ap") == 0)


def _build_cost_lines(versions: DataFrame) -> DataFrame:
    """Return one row per distribution for invoices with scan, header and distribution records in ``versions``."""

    def select_records(kind: str, *columns: str) -> DataFrame:
        return versions.where(F.col("record_kind") == kind).select(
            "invoice_id", *columns
        )

    invoices = select_records("scan", *_SCAN_COLUMNS).join(
        select_records("header", *_HEADER_COLUMNS), "invoice_id"
    )
    lines = skew_join(
        select_records("distribution", "dist_seq", *_DISTRIBUTION_COLUMNS),
        invoices,
        "invoice_id",
        "inner",
    )
    return lines.select(
        "invoice_id",
        "dist_seq",
        *_HEADER_COLUMNS,
        *_DISTRIBUTION_COLUMNS,
        *_SCAN_COLUMNS,
        is_true(_is_open()).alias("is_open"),
    )


def get_current_cost_lines(ap_history: DataFrame) -> DataFrame:
    """Return the current cost lines; ``is_open`` flags those that are neither deleted nor posted."""
    return _build_cost_lines(filter_current_versions(ap_history))


def get_open_cost_lines(ap_history: DataFrame) -> DataFrame:
    return get_current_cost_lines(ap_history).where("is_open")


def get_open_cost_lines_last_sunday(ap_history: DataFrame, as_of: date) -> DataFrame:
    """Return the cost lines that were open at the start of the Sunday before ``as_of``."""
    lines = _build_cost_lines(snapshot_as_of(ap_history, previous_sunday(as_of)))
    return lines.where("is_open").drop("deleted", "inserted_in_ap", "is_open")


def build_open_periods(ap_history: DataFrame) -> DataFrame:
    """Intersect the validity intervals of each invoice's open scan, header and distribution versions.

    Both bounds are inclusive. Overlapping versions of a record each match, and adjacent periods are not merged.
    """

    def select_versions(history: DataFrame, kind: str, *columns: str) -> DataFrame:
        version_id = F.col("version_id").alias(f"{kind}_version_id")
        records = history.where(F.col("record_kind") == kind)
        return records.select(
            "invoice_id", "valid_from", "valid_to", version_id, *columns
        )

    scans = select_versions(ap_history.where(_is_open()), "scan", "inserted_by")
    invoices = materialize(
        overlap_join(
            scans,
            select_versions(ap_history, "header", *_HEADER_COLUMNS),
            ["invoice_id"],
        )
    )
    lines = overlap_join(
        select_versions(ap_history, "distribution", "dist_seq", *_DISTRIBUTION_COLUMNS),
        invoices,
        ["invoice_id"],
    )
    return lines.select(
        "scan_version_id",
        "header_version_id",
        "distribution_version_id",
        F.col("valid_from").alias("open_from"),
        F.col("valid_to").alias("open_to"),
        "invoice_id",
        "dist_seq",
        *_HEADER_COLUMNS,
        *_DISTRIBUTION_COLUMNS,
        "inserted_by",
    )


def with_unposted_cost(postings: DataFrame, open_periods: DataFrame) -> DataFrame:
    """Return each billing with the count and total of its job's cost lines open at the start of its entry date.

    A job has many lines open at once, so a billing matches many ``open_periods``. The interval join runs on
    distinct job and date pairs, so billings that share a pair need only one lookup.
    """
    billings = postings.where(is_transaction_type(BILLING_TYPE)).select(
        "row_id", "dbid", "job", "invoice", "date_stamp", "amount"
    )
    billing_dates = materialize(
        billings.select("job", "date_stamp").dropna().distinct()
    )
    lines = materialize(open_periods.select("job", "open_from", "open_to", "amount"))
    grouped_lines = interval_join(
        billing_dates, lines, ["job"], "date_stamp", "open_from", "open_to"
    ).groupBy("job", "date_stamp")
    unposted_totals = grouped_lines.agg(
        F.count("*").alias("unposted_lines"), total("amount").alias("unposted_cost")
    )
    zero_filled_columns = {
        name: coalesce_zero(name) for name in ("unposted_lines", "unposted_cost")
    }
    return skew_join(billings, unposted_totals, ["job", "date_stamp"]).withColumns(
        zero_filled_columns
    )


def vendor_invoice_cost(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the current cost lines of scanned vendor invoices, plus a separate table of unposted lines."""
    warehouse = Warehouse(spark, settings)
    lines = warehouse.publish(
        "raw/vendor_invoice_cost",
        get_current_cost_lines(read_source(spark, source_dir, "ap_history")),
    )
    warehouse.publish("raw/open_vendor_invoice_cost", lines.where("is_open"))
    return lines


def open_vendor_invoice_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the vendor cost lines currently awaiting approval and therefore not yet posted to job cost."""
    return get_open_cost_lines(read_source(spark, source_dir, "ap_history"))


def vendor_invoice_cost_last_sunday(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish a snapshot of unposted vendor cost as of last Sunday, for week-over-week comparison."""
    lines = get_open_cost_lines_last_sunday(
        read_source(spark, source_dir, "ap_history"), settings.as_of
    )
    return publish("raw/vendor_invoice_cost_last_sunday", lines, settings)


def vendor_invoice_open_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every period in which a cost line was unposted, for point-in-time queries of unposted cost."""
    return build_open_periods(read_source(spark, source_dir, "ap_history"))


def billings_with_unposted_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each billing with its job's vendor cost that was unposted, and so not visible, at billing time."""
    return with_unposted_cost(
        read_postings(spark, source_dir), vendor_invoice_open_periods(spark, source_dir)
    )
