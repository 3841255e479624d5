"""Shared ingestion steps for uploaded CSV files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.settings import Settings
from tallybeam.sources.landing import (
    file_metadata_columns,
    get_earliest_landing_time,
    list_landed_files,
    filter_landed_since,
)
from tallybeam.sources.sheets import ParsedFeed
from tallybeam.sources.tables import read_source, source_path
from tallybeam.storage.scratch import materialize
from tallybeam.storage.tables import PARTITION_COLUMN
from tallybeam.storage.warehouse import Warehouse

_REJECTED, _NO_BATCH = "rejected", "none"


@dataclass(frozen=True)
class LatestBatchPolicy:
    """Rule for selecting a feed's current upload: the ``batch`` with the greatest non-null ``recency``.

    Both are expressions over accepted lines. ``batch`` must be a low-cardinality date or number.
    """

    batch: Column
    recency: Column


class UploadArchive:
    """Incrementally loaded upload history for a feed where only the latest batch is used.

    ``lines`` is partitioned by batch, with a separate partition for rejected lines. ``contents`` is a manifest of
    ingested source files, their partitions and their maximum recency in each. Every file is parsed once, so a run
    reads only new source files and the latest partition, regardless of history size.
    """

    def __init__(
        self, warehouse: Warehouse, feed: str, policy: LatestBatchPolicy
    ) -> None:
        self._spark, self._feed = warehouse.spark, feed
        batch = F.coalesce(policy.batch.cast("string"), F.lit(_NO_BATCH))
        self._partition = F.when(F.isnull("reason"), batch).otherwise(_REJECTED)
        self._recency = F.when(F.isnull("reason"), policy.recency)
        self.lines = warehouse.table(f"state/uploads/{feed}/lines", self._partition)
        self.contents = warehouse.table(f"state/uploads/{feed}/contents")
        self.rejected = warehouse.table(f"rejected/{feed}")

    def load(self, source_dir: str) -> DataFrame:
        """Ingest source changes, publish rejected lines, and return the accepted lines of the latest batch."""
        self._catch_up(source_dir)
        rejected_folder = self.lines.commit().folders.get(_REJECTED, "no rejects")
        if not self.rejected.has_stamp(rejected_folder):
            rejected_lines = ParsedFeed(
                self._feed, self.lines.read([_REJECTED]).drop("file")
            ).rejected
            self.rejected.replace(rejected_lines, stamp=rejected_folder)

        latest_partition = (
            self.contents.read().select(F.max_by(PARTITION_COLUMN, "recency")).scalar()
        )
        lines = self.lines.read_partitioned().where(
            F.col(PARTITION_COLUMN) == latest_partition
        )
        return ParsedFeed(self._feed, lines.drop("file", PARTITION_COLUMN)).accepted

    def _catch_up(self, source_dir: str) -> None:
        """Ingest new source files and delete stale lines from rewritten or removed ones.

        Falls back to a full reload if the previous run was interrupted between the two commits.
        """
        landed_files = materialize(
            list_landed_files(self._spark, source_path(source_dir, "sheet_lines"))
        )
        if not self.lines.exists() or self.contents.position() != self.lines.version():
            parsed_lines, manifest = self._parse(source_dir, landed_files)
            self.lines.replace(parsed_lines)
        else:
            old_manifest = self.contents.read()
            new_files = landed_files.join(old_manifest, "file", "left_anti")
            stale_entries = old_manifest.join(landed_files, "file", "left_anti")
            if new_files.select("file").union(stale_entries.select("file")).isEmpty():
                return
            parsed_lines, manifest = self._parse(source_dir, new_files)
            retained_entries = old_manifest.join(landed_files, "file", "left_semi")
            stale_partitions = {
                name
                for (name,) in stale_entries.select(PARTITION_COLUMN)
                .dropna()
                .distinct()
                .collect()
            }
            affected_partitions = (
                self.lines.partitions_of(parsed_lines) | stale_partitions
            )
            retained_lines = self.lines.read(affected_partitions).join(
                retained_entries, "file", "left_semi"
            )
            self.lines.replace_partitions(
                parsed_lines.unionByName(retained_lines), affected_partitions
            )
            manifest = manifest.unionByName(retained_entries)
        self.contents.replace(manifest, position=self.lines.version())

    def _parse(self, source_dir: str, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the feed's parsed lines from ``files`` and manifest rows for every file, even those with no lines."""
        recent_lines = filter_landed_since(
            read_source(self._spark, source_dir, "sheet_lines"),
            get_earliest_landing_time(files),
        )
        selected_lines = (
            recent_lines.select("*", *file_metadata_columns())
            .drop("landed_at")
            .join(files, "file", "left_semi")
        )
        parsed_lines = ParsedFeed.parse(selected_lines, self._feed).stored().lines
        file_partitions = parsed_lines.groupBy(
            "file", self._partition.alias(PARTITION_COLUMN)
        ).agg(F.max(self._recency).alias("recency"))
        return parsed_lines, files.select("file").join(file_partitions, "file", "left")


def load_sheet(
    sheet_lines: DataFrame,
    feed: str,
    transform: Callable[[DataFrame], DataFrame],
    table: str,
    settings: Settings,
) -> DataFrame:
    """Publish the feed's transformed accepted lines as ``table`` and its rejected lines as ``rejected/<feed>``."""
    parsed_feed = ParsedFeed.parse(sheet_lines, feed).stored()
    published, _ = Warehouse(sheet_lines.sparkSession, settings).publish_all(
        {
            table: transform(parsed_feed.accepted),
            f"rejected/{feed}": parsed_feed.rejected,
        }
    )
    return published
