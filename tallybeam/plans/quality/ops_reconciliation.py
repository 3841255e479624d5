"""Reconciliation of job measures between accounting and field operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import cast_to_total_type, coalesce_zero, total
from tallybeam.operators.documents import extract_json_fields, flatten, items
from tallybeam.operators.joins import skew_join
from tallybeam.plans.field_ops.accounting import (
    INVOICE_FIELDS,
    PAYMENT_FIELDS,
    get_accounting_summaries,
)
from tallybeam.plans.field_ops.job_records import (
    get_current_job_records,
    get_job_numbers,
)
from tallybeam.plans.jobs.master import read_active_jobs
from tallybeam.sources.feeds import get_feed_versions, get_latest_non_empty
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize

# Source of each measure: a job master column, a summary column, or an array in the detail payload.
_ACCOUNTING_MEASURES = {
    "contract": "total_contract",
    "cost": "jtd_cost",
    "billed": "jtd_work_billed",
    "received": "jtd_payments",
}
_SUMMARY_MEASURES = {"contract": "total_estimates", "cost": "total_job_cost"}
_DETAIL_MEASURES = {
    "billed": ("invoices", {"amount": INVOICE_FIELDS["amount"]}),
    "received": ("payments", {"amount": PAYMENT_FIELDS["amount"]}),
}


def _unpivot_measures(
    df: DataFrame, key: str, aggregations: Mapping[str, Column], value_column: str
) -> DataFrame:
    wide_df = df.groupBy(key).agg(
        *(
            cast_to_total_type(expr).alias(measure)
            for measure, expr in aggregations.items()
        )
    )
    return wide_df.unpivot(key, list(aggregations), "measure", value_column)


def get_ops_measures(ops_feed: DataFrame) -> DataFrame:
    """Return ``ops_amount`` by ``job_id`` and ``measure``.

    Tied feed versions are deduplicated by taking the maximum of each summary value or detail item amount.
    """
    max_aggregations = {
        measure: F.max(column_name)
        for measure, column_name in _SUMMARY_MEASURES.items()
    }
    ops_measures = _unpivot_measures(
        get_accounting_summaries(ops_feed), "job_id", max_aggregations, "ops_amount"
    )
    array_fields = {
        measure: items(*array_spec) for measure, array_spec in _DETAIL_MEASURES.items()
    }
    details = materialize(
        extract_json_fields(
            get_feed_versions(ops_feed, "accounting_detail", "job_id"),
            "payload",
            array_fields,
        )
    )
    for measure, (_, fields) in _DETAIL_MEASURES.items():
        latest_details = get_latest_non_empty(
            details.select("job_id", "modified", measure), "job_id", measure
        )
        exploded_items = flatten(latest_details, measure, fields, "place")
        deduplicated_items = exploded_items.groupBy("job_id", "place").agg(
            F.max("amount").alias("amount")
        )
        ops_measures = ops_measures.union(
            deduplicated_items.groupBy("job_id", F.lit(measure)).agg(total("amount"))
        )
    return ops_measures


def reconcile_systems(
    jobs: DataFrame, job_numbers: DataFrame, ops_measures: DataFrame
) -> DataFrame:
    """Compare accounting and field operations amounts by job number and measure.

    Field operations has no company dimension, so accounting amounts are summed across companies.
    """
    sum_aggregations = {
        measure: F.sum(column_name)
        for measure, column_name in _ACCOUNTING_MEASURES.items()
    }
    accounting_amounts = _unpivot_measures(
        jobs, "job", sum_aggregations, "accounting_amount"
    )
    job_numbers = job_numbers.withColumnRenamed("job_number", "job").dropna()
    expected_measures = job_numbers.withColumn(
        "measure", F.explode(F.lit(list(_ACCOUNTING_MEASURES)))
    )
    ops_amounts = expected_measures.join(ops_measures, ["job_id", "measure"], "left")
    difference = cast_to_total_type(
        coalesce_zero("accounting_amount") - coalesce_zero("ops_amount")
    )
    finding = (
        F.when(F.isnull("job_id"), "not in field operations")
        .when(difference == 0, "agrees")
        .when(F.isnull("accounting_amount") | F.isnull("ops_amount"), "figure missing")
        .otherwise("differs")
    )
    return skew_join(accounting_amounts, ops_amounts, ["job", "measure"]).select(
        "job",
        "measure",
        "job_id",
        "accounting_amount",
        "ops_amount",
        difference.alias("difference"),
        finding.alias("finding"),
    )


def ops_accounting_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each job's contract, cost, billing and receipts between accounting and field operations."""
    ops_feed = read_source(spark, source_dir, "ops_feed")
    job_numbers = get_job_numbers(get_current_job_records(ops_feed))
    return reconcile_systems(
        read_active_jobs(spark, source_dir), job_numbers, get_ops_measures(ops_feed)
    )
