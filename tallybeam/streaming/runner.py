"""Helpers for reading landed files as a stream and processing all available micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallybeam.sources.landing import list_landed_files
from tallybeam.sources.tables import (
    SCHEMAS,
    compute_input_fingerprint,
    read_source,
    source_is_file,
    source_path,
)
from tallybeam.storage.files import Folder
from tallybeam.storage.tables import Table, create_empty_df
from tallybeam.storage.warehouse import Warehouse

# Split a backlog into roughly the target number of batches, or more if a batch would exceed the file limit.
_TARGET_BATCH_COUNT = 3
_MAX_FILES_PER_BATCH = 10_000

_CHECKPOINT_DIR = "_checkpoint"


def files_per_batch(spark: SparkSession, folder: str) -> int:
    return max(
        1,
        min(
            ceil(list_landed_files(spark, folder).count() / _TARGET_BATCH_COUNT),
            _MAX_FILES_PER_BATCH,
        ),
    )


def stage_source_once(
    warehouse: Warehouse,
    source_dir: str,
    source: str,
    write_fn: Callable[[DataFrame, str], None],
) -> str:
    """Stage a source table as files that a stream can replay, and return their directory.

    A restarted stream must see the same files, so the directory is recorded in a manifest once it is fully written.
    """
    spark = warehouse.spark
    replay_dir = warehouse.path("state/replays")
    manifests = Folder(spark, replay_dir)
    manifest_name = f"{source}.json"
    fingerprint = compute_input_fingerprint(spark, source_dir, [source])
    if not manifests.has(manifest_name):
        staging_dir = f"{replay_dir}/{source}-{uuid4().hex[:8]}"
        write_fn(read_source(spark, source_dir, source), staging_dir)
        manifests.add_text(
            manifest_name, json.dumps({"folder": staging_dir, "stamp": fingerprint})
        )
    manifest = json.loads(manifests.read_text(manifest_name))
    if manifest["stamp"] != fingerprint:
        raise RuntimeError(
            f"{source} has changed since it was replayed; land new rows as files in {manifest['folder']}"
        )
    return manifest["folder"]


def stream_source(
    warehouse: Warehouse, source_dir: str, source: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream columns of a source table. A directory is read in place; a single file is first split into batches."""

    def write_batch_files(df: DataFrame, folder: str) -> None:
        df.select(*columns).write.option(
            "maxRecordsPerFile", ceil(df.count() / _TARGET_BATCH_COUNT)
        ).parquet(folder)

    spark, schema = warehouse.spark, SCHEMAS[source]
    is_file = source_is_file(spark, source_dir, source)
    folder = (
        stage_source_once(warehouse, source_dir, source, write_batch_files)
        if is_file
        else source_path(source_dir, source)
    )
    batch_size = files_per_batch(spark, folder)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", batch_size)
        .parquet(folder)
        .select(*columns)
    )


def process_available_batches(
    stream: DataFrame, table: Table, apply_batch: Callable[[DataFrame, int], None]
) -> DataFrame:
    """Process all data that has landed since the stream last ran, and return the contents of ``table``.

    The checkpoint is stored under the table directory, because the committed batch ids are only valid with it.
    If the first run finds no files, it applies one empty batch with id -1, which precedes all real batches.
    """
    if table.has_applied(0) and not Folder(table.spark, table.location).has(
        _CHECKPOINT_DIR
    ):
        raise RuntimeError(
            f"{table.location} has lost its checkpoint; new batches would be taken for old ones"
        )
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{table.location}/{_CHECKPOINT_DIR}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        apply_batch(create_empty_df(table.spark, stream.schema), -1)
    return table.read()
