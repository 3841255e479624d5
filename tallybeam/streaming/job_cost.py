"""Streaming aggregation of postings into monthly cost and billing totals per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import month_start
from tallybeam.plans.job_cost.postings import (
    BILLING_TYPE,
    COST_TYPES,
    is_transaction_type,
    filter_valid_postings,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.storage.partitions import month_partition
from tallybeam.storage.warehouse import Warehouse
from tallybeam.streaming.runner import process_available_batches, stream_source
from tallybeam.streaming.sinks import add_to_totals

_COLUMNS = (
    "dbid",
    "job",
    "cost_code",
    "transaction_type",
    "accounting_date",
    "amount",
    "deleted",
)
_KEYS = ("dbid", "job", "month_start")


def update_job_totals(job_cost_txn: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fold a stream of postings into ``prepared/job_cost_totals``. A late one counts in its own month."""
    totals = warehouse.table("prepared/job_cost_totals", month_partition("month_start"))
    amounts = (
        filter_valid_postings(job_cost_txn)
        .where(is_transaction_type(*COST_TYPES, BILLING_TYPE))
        .select(
            "dbid",
            "job",
            month_start("accounting_date").alias("month_start"),
            F.when(is_transaction_type(*COST_TYPES), F.col("amount")).alias("cost"),
            F.when(is_transaction_type(BILLING_TYPE), F.col("amount")).alias("billed"),
        )
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(totals, batch_df, _KEYS, ["cost", "billed"], batch_id)

    return process_available_batches(amounts, totals, apply_batch)


def stream_job_cost_totals(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each job's monthly cost and billing totals with newly landed postings."""
    warehouse = Warehouse(spark, settings)
    return update_job_totals(
        stream_source(warehouse, source_dir, "job_cost_txn", _COLUMNS), warehouse
    )
