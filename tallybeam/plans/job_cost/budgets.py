"""The cost codes of each job, with their budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import cost_code_key, is_postable
from tallybeam.functions.money import cast_to_total_type, sum_or_zero
from tallybeam.operators.versions import filter_not_deleted
from tallybeam.plans.job_cost.postings import (
    COST_TYPES,
    is_transaction_type,
    read_postings,
)
from tallybeam.plans.job_cost.vendor_invoices import get_open_cost_lines
from tallybeam.sources.tables import read_source, read_sources, select_records_by_kind

# Budget lines with this add-on code are excluded from cost reports.
EXCLUDED_EXTRA = "99-FCA"


def get_valid_cost_codes(app_records: DataFrame) -> DataFrame:
    """Return valid, non-deleted budget lines with the same ``jc_key`` as the postings. The key is not unique."""
    return (
        filter_not_deleted(select_records_by_kind(app_records, "job_cost_code"))
        .where(is_postable("cost_code") & (F.col("extra") != EXCLUDED_EXTRA))
        .select(
            "record_id",
            cost_code_key("job", "cost_code").alias("jc_key"),
            "job",
            "cost_code",
            "extra",
            "description",
            "status",
            "estimate",
        )
    )


def compare_with_budget(
    cost_codes: DataFrame, postings: DataFrame, unposted_lines: DataFrame
) -> DataFrame:
    """Aggregate budget, posted cost and unposted cost for each job and cost code that has any of the three."""

    def select_amounts(df: DataFrame, amount_col: str, kind: str) -> DataFrame:
        return df.select(
            "job",
            "cost_code",
            F.col(amount_col).alias("amount"),
            F.lit(kind).alias("kind"),
        )

    def sum_amounts(kind: str) -> Column:
        return sum_or_zero(F.when(F.col("kind") == kind, F.col("amount"))).alias(kind)

    all_amounts = (
        select_amounts(cost_codes, "estimate", "budget")
        .union(
            select_amounts(
                postings.where(is_transaction_type(*COST_TYPES)),
                "amount",
                "posted_cost",
            )
        )
        .union(select_amounts(unposted_lines, "amount", "unposted_cost"))
    )
    return (
        all_amounts.dropna(subset=["job", "cost_code"])
        .groupBy("job", "cost_code")
        .agg(
            F.bool_or(F.col("kind") == "budget").alias("is_budgeted"),
            sum_amounts("budget"),
            sum_amounts("posted_cost"),
            sum_amounts("unposted_cost"),
        )
        .withColumn(
            "remaining",
            cast_to_total_type(
                F.col("budget") - F.col("posted_cost") - F.col("unposted_cost")
            ),
        )
    )


def cost_code_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's valid cost codes, with the join key to its postings."""
    return get_valid_cost_codes(read_source(spark, source_dir, "app_records"))


def cost_code_budget_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cost code's remaining budget after posted cost and invoices awaiting approval."""
    app_records, ap_history = read_sources(
        spark, source_dir, "app_records", "ap_history"
    )
    return compare_with_budget(
        get_valid_cost_codes(app_records),
        read_postings(spark, source_dir),
        get_open_cost_lines(ap_history),
    )
