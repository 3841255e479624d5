"""Line-level reconciliation of job cost against the general ledger (GL).

The aggregate reconciliation finds batches with a variance. Line matching identifies the lines that cause it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import month_start
from tallybeam.functions.money import cast_to_total_type, coalesce_zero
from tallybeam.operators.matching import match_one_to_one
from tallybeam.plans.job_cost.postings import read_postings
from tallybeam.plans.ledger.reconciliation import (
    FIRST_COST_ACCOUNT,
    account_number,
    filter_job_account_lines,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import publish

UNMATCHED_TABLE = "prepared/gl_job_cost_unpaired_lines"
JOB_COST, LEDGER = "JC", "GL"

_LINE_COLUMNS = ("row_id", "dbid", "batch", "full_account", "job", "accounting_date")
# The job is not a match key because it is often missing from the GL.
_MATCH_KEYS = ("dbid", "batch", "full_account", "amount", "month")


def union_job_cost_and_gl_lines(postings: DataFrame, gl_txn: DataFrame) -> DataFrame:
    """Union job-cost postings and GL lines, tagged by ``side``.

    Revenue is a credit in the GL but a positive amount in job cost, so GL revenue is negated.
    """
    balance = coalesce_zero("debit") + coalesce_zero("credit")
    signed_amount = F.when(
        account_number("full_account") < FIRST_COST_ACCOUNT, -balance
    ).otherwise(balance)
    job_cost_lines = postings.select(
        F.lit(JOB_COST).alias("side"),
        *_LINE_COLUMNS,
        cast_to_total_type("amount").alias("amount"),
    )
    return job_cost_lines.union(
        filter_job_account_lines(gl_txn).select(
            F.lit(LEDGER), *_LINE_COLUMNS, cast_to_total_type(signed_amount)
        )
    )


def with_matched_row_id(lines: DataFrame, tolerance_days: int) -> DataFrame:
    """Add ``partner_row_id`` to the materialized ``union_job_cost_and_gl_lines`` output; null if unmatched."""
    lines_with_month = lines.withColumn("month", month_start("accounting_date"))
    job_cost_lines, gl_lines = (
        lines_with_month.where(F.col("side") == side) for side in (JOB_COST, LEDGER)
    )
    pairs = match_one_to_one(
        job_cost_lines,
        gl_lines,
        _MATCH_KEYS,
        "accounting_date",
        "row_id",
        tolerance_days,
    )
    stacked_ids = F.stack(
        F.lit(2),
        F.lit(JOB_COST),
        "left_id",
        "right_id",
        F.lit(LEDGER),
        "right_id",
        "left_id",
    )
    return lines.join(
        pairs.select(stacked_ids.alias("side", "row_id", "partner_row_id")),
        ["side", "row_id"],
        "left",
    )


def gl_job_cost_line_matching(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return job-cost postings and GL lines with their matched row IDs, and publish the unmatched lines."""
    lines = materialize(
        union_job_cost_and_gl_lines(
            read_postings(spark, source_dir), read_source(spark, source_dir, "gl_txn")
        )
    )
    match_results = materialize(
        with_matched_row_id(lines, settings.matching_tolerance_days)
    )
    publish(
        UNMATCHED_TABLE,
        match_results.where(F.isnull("partner_row_id")).drop("partner_row_id"),
        settings,
    )
    return match_results
