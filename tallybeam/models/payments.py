"""Predict how long customers take to pay their invoices."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import job_type_number
from tallybeam.functions.money import coalesce_zero, sum_or_zero
from tallybeam.models.training import (
    SCORE,
    TEST,
    TRAIN,
    ModelRun,
    lacks_amount,
    log_amount,
    training_median,
)
from tallybeam.operators.joins import skew_join
from tallybeam.operators.versions import filter_not_deleted
from tallybeam.plans.receivables.invoices import ISSUING_TYPES
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import Warehouse

_DEFAULT_DAYS = 30.0
# Each customer effect is shrunk towards zero by a prior of this many invoices from an average customer.
_PRIOR_INVOICES = 3


def get_issued_invoices(ar_txn: DataFrame, first_test_year: int) -> DataFrame:
    """Return one row per invoice, with the days to its first cash receipt, if any."""
    is_issue = F.col("transaction_type").isin(*ISSUING_TYPES)
    is_receipt = F.col("transaction_type") == "Cash receipt"
    issued_date, paid_date = (
        F.min(F.when(cond, F.col("accounting_date"))) for cond in (is_issue, is_receipt)
    )
    split = (
        F.when(F.isnull("actual_days"), SCORE)
        .when(F.year("issued_date") < first_test_year, TRAIN)
        .otherwise(TEST)
    )
    return (
        filter_not_deleted(ar_txn)
        .where((is_issue | is_receipt) & F.isnotnull("accounting_date"))
        .where((F.col("customer") != "") & (F.col("invoice") != ""))
        .groupBy("dbid", "customer", "invoice")
        .agg(
            issued_date.alias("issued_date"),
            sum_or_zero(F.when(is_issue, F.col("amount"))).alias("amount"),
            F.datediff(paid_date, issued_date).alias("actual_days"),
            F.min(F.when(is_issue, job_type_number("job"))).alias("job_type_number"),
        )
        .where(F.isnotnull("issued_date"))
        .withColumn("split", split)
    )


def _fit_days_to_pay(invoices: DataFrame, run: ModelRun) -> DataFrame:
    """Regress the cube root of days to pay on job type, company and amount, then add a per-customer effect.

    The cube root reduces the influence of very late payments and preserves the sign of advance payments.
    Customer cardinality is too high for one coefficient each, so the effects are saved with the model
    as a table of each customer's smoothed mean training residual.
    """
    features = {
        "dbid": F.col("dbid"),
        "job_type_number": F.coalesce("job_type_number", F.lit("no job")),
        "log_amount": log_amount("amount"),
        "lacks_amount": lacks_amount("amount"),
    }
    labelled = invoices.withColumn("label", F.cbrt("actual_days"))
    scored = run.fit_and_apply(
        labelled, features, LinearRegression(solver="normal", regParam=1e-3)
    )
    smoothed_residual = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + _PRIOR_INVOICES
    )
    customer_effects = (
        scored.where(F.col("split") == TRAIN)
        .groupBy("customer")
        .agg(smoothed_residual.alias("habit"))
    )
    days = (F.col("prediction") + coalesce_zero("habit")) ** 3
    return skew_join(
        scored, run.save_table("customer_habits", customer_effects), "customer"
    ).withColumn("predicted_days", days)


def predict_days_to_pay(invoices: DataFrame, run: ModelRun) -> DataFrame:
    invoices = materialize(invoices)
    median = training_median(invoices, "actual_days")
    if median is None:
        scored = invoices.withColumn("predicted_days", F.lit(_DEFAULT_DAYS))
        median = _DEFAULT_DAYS
    else:
        scored = _fit_days_to_pay(invoices, run)
    scored = scored.select(
        "dbid",
        "customer",
        "invoice",
        "issued_date",
        "amount",
        "split",
        "actual_days",
        "predicted_days",
    )
    run.report_error(scored, "actual_days", "predicted_days", median)
    return scored


def days_to_pay_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the days to first payment for each invoice, for cash planning."""
    invoices = get_issued_invoices(
        read_source(spark, source_dir, "ar_txn"), settings.as_of.year
    )
    return predict_days_to_pay(
        invoices, ModelRun(Warehouse(spark, settings), "days_to_pay")
    )
