"""Idempotent micro-batch sinks that skip batches already written."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybeam.functions.money import sum_or_zero
from tallybeam.storage.files import Folder
from tallybeam.storage.tables import Table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_once(location: str, rows: DataFrame, batch_id: int) -> None:
    """Atomically add the partition ``batch=<id>`` to a plain Parquet directory, unless it already exists."""
    folder = Folder(rows.sparkSession, location)
    partition_dir = f"batch={batch_id}"
    staging_dir = f"_draft-{uuid4().hex}"
    if not folder.has(partition_dir):
        rows.write.parquet(f"{location}/{staging_dir}")
        folder.move(staging_dir, partition_dir)


def add_to_totals(
    table: Table,
    lines: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str],
    batch_id: int,
) -> None:
    """Add a batch to each key's stored ``amounts`` and ``line_count``, rewriting only the affected partitions."""
    if table.has_applied(batch_id):
        return
    sum_exprs = [sum_or_zero(name).alias(name) for name in amounts]
    with cached(
        lines.groupBy(*keys).agg(*sum_exprs, F.count("*").alias("line_count"))
    ) as totals:
        affected_partitions = table.partitions_of(totals)
        if table.exists():
            combined = table.read(affected_partitions).unionByName(totals)
            totals = combined.groupBy(*keys).agg(
                *sum_exprs, F.sum("line_count").alias("line_count")
            )
        table.replace_partitions(totals, affected_partitions, batch_id)
