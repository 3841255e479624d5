"""Unbilled jobs whose revenue is based on an estimated price (the job size)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.operators.joins import anti_join
from tallybeam.plans.job_cost.postings import (
    BILLING_TYPE,
    is_transaction_type,
    read_postings,
)
from tallybeam.plans.revenue.events import get_latest_job_masters
from tallybeam.plans.revenue.recognition import earns_revenue, is_excluded
from tallybeam.settings import DEFAULTS, RevenueRules, Settings
from tallybeam.sources.tables import read_source


def find_unbilled_jobs_with_size(
    postings: DataFrame, job_master: DataFrame, as_of: date, rules: RevenueRules
) -> DataFrame:
    """Return jobs that have a size entry in the revenue ledger and no billed amount on their latest entry.

    Neither condition depends on costs or contracts, so the ledger need not be built. As in the ledger, a billing
    with a null date gives the last dated billing a null end, and nothing counts as billed from that day on.
    """
    accounting_date = F.col("accounting_date")
    billing_totals = (
        postings.where(is_transaction_type(BILLING_TYPE))
        .groupBy("job")
        .agg(
            F.sum(F.when(accounting_date <= as_of, F.col("amount"))).alias("billed"),
            (
                F.bool_and(accounting_date.isNotNull())
                | F.bool_or(accounting_date > as_of)
            ).alias("is_in_force"),
        )
    )
    has_size_entry = (F.col("size") != 0) & (F.col("new_date") <= as_of)
    sized_jobs = get_latest_job_masters(job_master).where(
        has_size_entry & earns_revenue() & ~is_excluded(rules)
    )
    return anti_join(
        sized_jobs.select("job"),
        billing_totals.where(F.col("is_in_force") & (F.col("billed") != 0)),
        "job",
    )


def sized_unbilled_jobs(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return jobs with an estimated size but no net billing, which revenue reports exclude."""
    job_master = read_source(spark, source_dir, "job_master")
    return find_unbilled_jobs_with_size(
        read_postings(spark, source_dir), job_master, settings.as_of, settings.revenue
    )
