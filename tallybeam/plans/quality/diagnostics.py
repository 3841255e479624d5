"""Duplicate key checks and impact analysis for logic changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.operators.checks import summarise_change_impact, find_duplicate_keys
from tallybeam.plans.field_ops.participants import participants_pivot
from tallybeam.plans.job_cost.budgets import cost_code_master
from tallybeam.plans.receivables.headers import invoice_headers


def duplicate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicates in the data product join keys that reports assume are unique."""
    keys_by_product = {
        "participants_pivot": participants_pivot(spark, source_dir).select(
            "job_number"
        ),
        "cost_code_master": cost_code_master(spark, source_dir)
        .select("jc_key")
        .dropna(),
        "invoice_headers": invoice_headers(spark, source_dir).select("unique_id"),
    }
    duplicates = (
        find_duplicate_keys(keys.toDF("key_value"), ["key_value"]).select(
            F.lit(product).alias("product"), "*"
        )
        for product, keys in keys_by_product.items()
    )
    return reduce(DataFrame.union, duplicates)


def header_join_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the invoice headers each company loses when the customer join also matches on company."""
    before, after = (
        invoice_headers(spark, source_dir, match_company)
        for match_company in (False, True)
    )
    return summarise_change_impact(before, after, "dbid", "unique_id")
