"""SCD Type 2 history of each job's estimate and cost totals, built from summaries that arrive out of order.

Two tables are stored. The versions table retains every version received, even unchanged ones, because a
late-arriving predecessor can turn an unchanged version into a change. The history table holds the validity
periods. Both are partitioned by job ID range, and a batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.operators.documents import extract_json_fields
from tallybeam.operators.intervals import build_scd2_history
from tallybeam.operators.joins import semi_join, anti_join
from tallybeam.plans.field_ops.accounting import SUMMARY_FEED, SUMMARY_FIELDS
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.feeds import get_feed_versions
from tallybeam.sources.landing import (
    get_earliest_landing_time,
    list_landed_files,
    filter_landed_since,
)
from tallybeam.sources.tables import read_source, source_path
from tallybeam.storage.partitions import merge_id_range_partitions
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import Warehouse

TRACKED_FIELDS = {
    name: SUMMARY_FIELDS[name] for name in ("total_estimates", "total_job_cost")
}


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by job and modification time, keeping the maximum payload so arrival order does not matter."""
    return versions.groupBy("job_id", "modified").agg(F.max("payload").alias("payload"))


def build_summary_history(versions: DataFrame) -> DataFrame:
    """Build SCD2 history from ``deduplicate_versions`` output, one row per job and period of unchanged totals."""
    return build_scd2_history(
        extract_json_fields(versions, "payload", TRACKED_FIELDS),
        ["job_id"],
        "modified",
        list(TRACKED_FIELDS),
    )


class SummaryHistory:
    """The summary versions and history tables of one target warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.versions = warehouse.table("state/summary_versions")
        self.history = warehouse.table("prepared/summary_history")

    def exists(self) -> bool:
        return self.versions.exists() and self.history.exists()

    def merge(self, summaries: DataFrame) -> None:
        """Merge a batch of ``ops_feed`` rows into the history. The merge is idempotent."""
        incoming = get_feed_versions(summaries, SUMMARY_FEED, "job_id").where(
            F.isnotnull("modified")
        )

        def merge_versions(existing: DataFrame | None) -> DataFrame:
            return deduplicate_versions(
                incoming if existing is None else existing.union(incoming)
            )

        versions = merge_id_range_partitions(
            self.versions, incoming, ["job_id"], merge_versions
        )
        periods = build_summary_history(semi_join(versions, incoming, "job_id"))

        def replace_job_periods(existing: DataFrame | None) -> DataFrame:
            return (
                periods
                if existing is None
                else periods.union(anti_join(existing, incoming, "job_id"))
            )

        merge_id_range_partitions(
            self.history, incoming, ["job_id"], replace_job_periods
        )


def summary_history_merge(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the job summary history, with one batch per ingestion year.

    Reading starts at the oldest file not processed by a completed run. The file list is checkpointed last,
    so an interrupted run can safely be retried.
    """
    warehouse = Warehouse(spark, settings)
    history_store = SummaryHistory(warehouse)
    processed_files = warehouse.table("state/summary_files")
    landed_files = unprocessed_files = list_landed_files(
        spark, source_path(source_dir, "ops_feed")
    )
    if processed_files.exists() and history_store.exists():
        unprocessed_files = landed_files.join(
            processed_files.read(), "file", "left_anti"
        )
    pending = filter_landed_since(
        read_source(spark, source_dir, "ops_feed"),
        get_earliest_landing_time(unprocessed_files),
    )
    pending = materialize(pending.where(F.col("feed") == SUMMARY_FEED))

    for (year,) in sorted(pending.select(F.year("synced")).distinct().collect()):
        history_store.merge(pending.where(F.year("synced") == year))
    if not history_store.exists():
        # No data has arrived yet; create empty tables so readers do not hit a missing table.
        history_store.merge(pending)
    processed_files.replace(landed_files)
    return history_store.history.read()
