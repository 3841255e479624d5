"""Employee headcount and reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import cast_to_total_type, coalesce_zero
from tallybeam.operators.graphs import nullify_invalid_parents, sum_descendant_weights
from tallybeam.operators.versions import (
    semi_join_latest_version,
    get_latest_versions,
    get_latest_batch,
)
from tallybeam.plans.uploads import LatestBatchPolicy, UploadArchive
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.sheets import ParsedFeed
from tallybeam.sources.tables import read_source
from tallybeam.storage.partitions import hash_partition
from tallybeam.storage.warehouse import Warehouse

# Roster file names contain no date, so the archive is partitioned by a hash of the file name.
_ARCHIVE_BUCKETS = 1024


def _upload_order() -> Column:
    return F.struct("modified", "file_name")


def get_latest_roster(accepted: DataFrame) -> DataFrame:
    """Return the most recently uploaded roster, since each file is a full snapshot.

    A re-uploaded file retains stale rows from the earlier upload, so only each employee's latest rows are kept.
    """
    latest_batch = get_latest_batch(accepted, "file_name", _upload_order())
    return semi_join_latest_version(
        latest_batch, latest_batch, ["associate_id"], "modified"
    )


def roll_up_reporting_hierarchy(roster: DataFrame) -> DataFrame:
    """Aggregate headcount and salary over each employee's direct and indirect reports.

    Employees in a reporting cycle are counted once.
    """
    latest_records = get_latest_versions(
        roster.where(F.isnotnull("associate_id")), ["associate_id"], "line_no"
    )
    hierarchy = nullify_invalid_parents(
        latest_records.select(
            F.col("associate_id").alias("node"),
            F.col("reports_to").alias("parent"),
            F.lit(1).cast("bigint").alias("people"),
            coalesce_zero("annual_salary").alias("salary"),
        )
    )
    direct_report_counts = hierarchy.groupBy(F.col("parent").alias("node")).count()
    return (
        sum_descendant_weights(hierarchy, ["people", "salary"])
        .join(direct_report_counts, "node", "left")
        .select(
            F.col("node").alias("associate_id"),
            coalesce_zero("count").alias("direct_reports"),
            F.col("people").alias("total_reports"),
            cast_to_total_type("salary").alias("total_salary"),
        )
    )


def current_headcount(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the current staff roster, including terminated employees."""
    warehouse = Warehouse(spark, settings)
    batch_policy = LatestBatchPolicy(
        batch=hash_partition("file_name", _ARCHIVE_BUCKETS), recency=_upload_order()
    )
    candidates = UploadArchive(warehouse, "headcount", batch_policy).load(source_dir)
    return warehouse.publish("raw/current_headcount", get_latest_roster(candidates))


def reporting_chain_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return headcount and salary under each employee, across all levels of the reporting hierarchy."""
    feed = ParsedFeed.parse(
        read_source(spark, source_dir, "sheet_lines"), "headcount"
    ).stored()
    return roll_up_reporting_hierarchy(get_latest_roster(feed.accepted))
