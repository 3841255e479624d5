"""Trace a job's measures across data products to find the step at which they diverge."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import cast_to_total_type, sum_or_zero
from tallybeam.plans.job_cost.postings import (
    BILLING_TYPE,
    CONTRACT_TYPES,
    COST_TYPES,
    is_transaction_type,
)
from tallybeam.plans.jobs.history import job_snapshot_last_sunday
from tallybeam.plans.ledger.reconciliation import (
    FIRST_COST_ACCOUNT,
    account_number,
    job_gl_metrics,
)
from tallybeam.plans.receivables.headers import invoice_headers
from tallybeam.plans.receivables.invoices import invoiced_amounts, payments
from tallybeam.plans.revenue.events import RevenueInputs
from tallybeam.plans.revenue.ledger import build_revenue_ledger
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_sources

MEASURES = ("contract", "cost", "billed", "received")


def read_traced_products(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    job: str | None = None,
) -> dict[str, DataFrame]:
    """Return the traced data products by name, optionally filtered to one ``job``, without publishing them."""

    def filter_by_job(df: DataFrame) -> DataFrame:
        return df.where(F.isnotnull("job") if job is None else F.col("job") == job)

    receivables_args = (
        *read_sources(spark, source_dir, "ar_txn", "app_records"),
        settings.books_company,
    )
    inputs = RevenueInputs.read(spark, source_dir, settings).narrowed(filter_by_job)
    return {
        "invoice_headers": filter_by_job(invoice_headers(spark, source_dir)),
        "invoice_amounts_all_companies": filter_by_job(
            invoiced_amounts(*receivables_args)
        ),
        "invoice_payments_all_companies": filter_by_job(payments(*receivables_args)),
        "job_cost_lines": inputs.postings,
        "job_gl_metrics": filter_by_job(job_gl_metrics(spark, source_dir)),
        "revenue_model": build_revenue_ledger(inputs, settings.as_of, settings.revenue),
        "job_snapshot_last_sunday": filter_by_job(
            job_snapshot_last_sunday(spark, source_dir, settings)
        ),
    }


def _measure_expressions() -> dict[str, dict[str, Column]]:
    """Return the row-level expression for each available measure, keyed by data product."""
    amount = F.col("amount")
    balance = F.col("balance")
    is_revenue = account_number("full_account") < FIRST_COST_ACCOUNT
    is_latest = F.col("is_latest") == 1
    return {
        "invoice_headers": {},
        "invoice_amounts_all_companies": {"billed": amount},
        "invoice_payments_all_companies": {"received": -amount},
        "job_cost_lines": {
            "contract": F.when(is_transaction_type(*CONTRACT_TYPES), amount),
            "cost": F.when(is_transaction_type(*COST_TYPES), amount),
            "billed": F.when(is_transaction_type(BILLING_TYPE), amount),
        },
        "job_gl_metrics": {
            "cost": F.when(~is_revenue, balance),
            "billed": F.when(is_revenue, -balance),
        },
        "revenue_model": {
            "contract": F.when(is_latest, F.col("contract_value")),
            "cost": F.when(is_latest, F.col("jtd_cost")),
            "billed": F.when(is_latest, F.col("jtd_billed")),
        },
        "job_snapshot_last_sunday": {
            "contract": F.col("total_contract"),
            "cost": F.col("jtd_cost"),
            "billed": F.col("jtd_work_billed"),
        },
    }


def aggregate_product_measures(products: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate to one row per job and data product. Measures that a product does not provide are null."""

    def aggregate_product(name: str, df: DataFrame) -> DataFrame:
        accounting_date = (
            F.col("accounting_date")
            if "accounting_date" in df.columns
            else F.lit(None).cast("date")
        )
        aggregations = {
            measure: sum_or_zero(expr)
            for measure, expr in _measure_expressions()[name].items()
        }
        return df.groupBy("job").agg(
            F.lit(name).alias("product"),
            F.count("*").alias("row_count"),
            F.min(accounting_date).alias("first_date"),
            F.max(accounting_date).alias("last_date"),
            *(
                aggregations.get(measure, cast_to_total_type(F.lit(None))).alias(
                    measure
                )
                for measure in MEASURES
            ),
        )

    return reduce(
        DataFrame.union, (aggregate_product(name, df) for name, df in products.items())
    )


def job_product_trace(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every job's contract, cost, billing and receipts as reported by each of the seven data products."""
    return aggregate_product_measures(read_traced_products(spark, source_dir, settings))
