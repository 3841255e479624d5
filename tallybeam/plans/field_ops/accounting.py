"""Invoices, payments and costs from the field-operations system, tracked separately from the accounting ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import size_group, total
from tallybeam.operators.documents import (
    Fields,
    day,
    flatten,
    identifier,
    items,
    number,
    text,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.feeds import parse_latest_documents, explode_latest_items
from tallybeam.sources.tables import read_source
from tallybeam.storage.warehouse import export, publish

SUMMARY_FEED = "accounting_summary"

SUMMARY_FIELDS = {
    "total_estimates": number("total_estimates"),
    "total_job_cost": number("total_job_cost"),
    "labor_cost": number("labor_cost"),
    "subtrade_cost": number("subtrade_cost"),
    "actual_gp_percent": number("actual_gross_profit_percentage"),
    "estimated_gp_percent": number(
        "estimate_gross_profit_percentage_after_woadjustment"
    ),
}
INVOICE_FIELDS = {
    "invoice_id": identifier("InvoiceID"),
    "amount": number("Amount"),
    "tax": number("Tax"),
    "invoice_balance": number("InvoiceBalance"),
    "date_added": day("DateAdded"),
    "date_invoiced": day("DateInvoiced"),
    "date_last_update": day("DateLastUpdate"),
}
INVOICE_LINE_FIELDS = {
    "invoice_line_item_id": identifier("InvoiceLineItemID"),
    "item_description": text("ItemDescription"),
    "line_date": day("LineDate"),
    "rate": number("Rate"),
    "extended_amount": number("ExtendedAmount"),
    "overhead": number("Overhead"),
    "profit": number("Profit"),
    "status": text("Status"),
}
PAYMENT_FIELDS = {
    "payment_id": identifier("PaymentID"),
    "invoice_id": identifier("InvoiceID"),
    "amount": number("Amount"),
    "discount_amount": number("DiscountAmount"),
    "date_paid": day("DatePaid"),
    "mode": text("Mode"),
    "memo": text("Memo"),
    "status": text("Status"),
}
COSTING_FIELDS = {
    "job_costing_id": identifier("JobCostingID"),
    "costing_date": day("Date"),
    "job_cost_type_category": text("JobCostTypeCategory"),
    "description": text("Description"),
    "quantity": number("Quantity"),
    "uom": text("UOM"),
    "rate": number("Rate"),
    "amount": number("Extended"),
    "status": text("Status"),
}


def _get_detail_items(
    ops_feed: DataFrame, path: str, fields: Fields, position_col: str
) -> DataFrame:
    return explode_latest_items(
        ops_feed, "accounting_detail", "job_id", path, fields, position_col
    )


def invoices(ops_feed: DataFrame, fields: Fields = INVOICE_FIELDS) -> DataFrame:
    return _get_detail_items(ops_feed, "invoices", fields, "invoice_index")


def invoice_lines(ops_feed: DataFrame) -> DataFrame:
    """Return current invoice line items. An invoice with no lines does not fall back to an older version."""
    header_fields = {
        name: INVOICE_FIELDS[name]
        for name in ("invoice_id", "date_added", "date_invoiced")
    }
    invoices_with_lines = invoices(
        ops_feed,
        {**header_fields, "lines": items("InvoiceLineItems", INVOICE_LINE_FIELDS)},
    )
    return flatten(invoices_with_lines, "lines", INVOICE_LINE_FIELDS, "line_index")


def get_accounting_summaries(ops_feed: DataFrame) -> DataFrame:
    """Return the latest summary for each job, with gross-profit percentages converted to fractions."""
    return parse_latest_documents(
        ops_feed, SUMMARY_FEED, "job_id", SUMMARY_FIELDS
    ).select(
        "job_id",
        "total_estimates",
        "total_job_cost",
        "labor_cost",
        "subtrade_cost",
        (F.col("actual_gp_percent") / 100).cast("double").alias("actual_gp_share"),
        (F.col("estimated_gp_percent") / 100)
        .cast("double")
        .alias("estimated_gp_share"),
    )


def get_summaries_with_tax(ops_feed: DataFrame) -> DataFrame:
    tax_by_job = (
        invoices(ops_feed, {"tax": INVOICE_FIELDS["tax"]})
        .groupBy("job_id")
        .agg(total("tax").alias("tax"))
    )
    summaries_with_tax = get_accounting_summaries(ops_feed).join(
        tax_by_job, "job_id", "left"
    )
    return summaries_with_tax.withColumn("size_group", size_group("total_estimates"))


def ops_accounting_summary(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each field-operations job's current accounting summary, with invoice tax and size group."""
    summaries = get_summaries_with_tax(read_source(spark, source_dir, "ops_feed"))
    return publish("raw/ops_accounting_summary", summaries, settings)


def ops_invoices(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current field-operations invoices to the CRM."""
    return export(
        "crm/invoices", invoices(read_source(spark, source_dir, "ops_feed")), settings
    )


def ops_invoice_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the current field-operations invoice line items to the CRM."""
    return export(
        "crm/invoice_lines",
        invoice_lines(read_source(spark, source_dir, "ops_feed")),
        settings,
    )


def ops_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current field-operations payments, one per row."""
    return _get_detail_items(
        read_source(spark, source_dir, "ops_feed"),
        "payments",
        PAYMENT_FIELDS,
        "payment_index",
    )


def ops_job_costing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current field-operations cost lines, one per row."""
    return _get_detail_items(
        read_source(spark, source_dir, "ops_feed"),
        "job_costings",
        COSTING_FIELDS,
        "line_index",
    )
