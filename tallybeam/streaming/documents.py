"""Streaming upsert of the latest version of each field-operations document."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.operators.documents import is_json_object
from tallybeam.operators.joins import semi_join, anti_join
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.storage.partitions import merge_id_range_partitions
from tallybeam.storage.warehouse import Warehouse
from tallybeam.streaming.runner import process_available_batches, stream_source
from tallybeam.streaming.sinks import append_once, cached

_KEYS = ("feed", "entity_id")
_VERSION_COLUMNS = ("modified", "payload")


def newest_documents(arrived: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the latest incoming or stored record per entity. Stored documents with no update pass through unchanged.

    Timestamp ties are broken by payload, so the result does not depend on arrival order.
    """
    candidates = arrived.select(*_KEYS, *_VERSION_COLUMNS)
    if stored is not None:
        candidates = candidates.unionByName(semi_join(stored, arrived, _KEYS))
    latest = (
        candidates.groupBy(*_KEYS)
        .agg(F.max(F.struct(*_VERSION_COLUMNS)).alias("version"))
        .select(*_KEYS, "version.*")
    )
    return (
        latest
        if stored is None
        else latest.unionByName(anti_join(stored, arrived, _KEYS))
    )


def upsert_latest_documents(ops_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a stream of deliveries into ``raw/ops_latest``; unusable ones go to ``rejected/ops_feed``."""
    latest_table = warehouse.table("raw/ops_latest")
    rejection_reason = (
        F.when(F.isnull("modified"), "no version time")
        .when(F.isnull("payload"), "no payload")
        .when(~is_json_object("payload"), "payload is not a JSON object")
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if latest_table.has_applied(batch_id):
            return
        with cached(batch_df):
            append_once(
                warehouse.path("rejected/ops_feed"),
                batch_df.where(F.isnotnull("reason")),
                batch_id,
            )
            valid_df = batch_df.where(F.isnull("reason"))
            merge_id_range_partitions(
                latest_table,
                valid_df,
                _KEYS,
                partial(newest_documents, valid_df),
                batch_id,
            )

    return process_available_batches(
        ops_feed.withColumn("reason", rejection_reason), latest_table, apply_batch
    )


def stream_ops_latest_upsert(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert newly landed records into the table of current field-operations documents."""
    warehouse = Warehouse(spark, settings)
    return upsert_latest_documents(
        stream_source(warehouse, source_dir, "ops_feed"), warehouse
    )
