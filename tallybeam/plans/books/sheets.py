"""Load and publish the latest of the small company's weekly spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import parse_date_prefix
from tallybeam.operators.windows import SeriesSpec, forward_fill, apply_blocked_window
from tallybeam.plans.uploads import LatestBatchPolicy, UploadArchive
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.sheets import SHEET_SCHEMAS
from tallybeam.storage.warehouse import Warehouse

# Forward-fill in blocks of 2^18 line numbers so that a large file is split across tasks.
_BLOCK_BITS = 18


def _read_latest_sheets(warehouse: Warehouse, source_dir: str, feed: str) -> DataFrame:
    """Read the files with the latest date prefix. Files without jobs are ignored when determining that date."""
    file_date = parse_date_prefix("file_name")
    batch_policy = LatestBatchPolicy(
        batch=file_date, recency=F.when(F.isnotnull("job"), file_date)
    )
    return (
        UploadArchive(warehouse, feed, batch_policy)
        .load(source_dir)
        .withColumn("file_date", file_date)
    )


def build_current_aging(latest_sheets: DataFrame) -> DataFrame:
    """Forward-fill client names, then drop rows without a job.

    The sheet names a client only on the first row of its group, and that row may have no job.
    """
    lines = latest_sheets.withColumn("block", F.shiftright("line_no", _BLOCK_BITS))
    series = SeriesSpec(["file_name"], "block", ["line_no"])
    return (
        apply_blocked_window(
            lines, series, client_name=forward_fill("client", "line_no")
        )
        .where(F.isnotnull("job"))
        .select("file_name", "line_no", "client_name", *SHEET_SCHEMAS["aging"])
        .drop("client")
    )


def build_current_wip(latest_sheets: DataFrame) -> DataFrame:
    """Return the WIP rows that have a job. The figures are entered manually and passed through unchanged."""
    return latest_sheets.where(F.isnotnull("job")).select(
        "file_name", "line_no", "file_date", *SHEET_SCHEMAS["wip"]
    )


def books_aging_sheet(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the small company's latest aging spreadsheet, with client names forward-filled."""
    warehouse = Warehouse(spark, settings)
    latest_sheets = _read_latest_sheets(warehouse, source_dir, "aging")
    return warehouse.publish(
        "prepared/books_aging_sheet", build_current_aging(latest_sheets)
    )


def books_wip_sheet(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the small company's latest work-in-progress spreadsheet."""
    warehouse = Warehouse(spark, settings)
    latest_sheets = _read_latest_sheets(warehouse, source_dir, "wip")
    return warehouse.publish(
        "prepared/books_wip_sheet", build_current_wip(latest_sheets)
    )
