"""Streaming ingestion of payroll files into weekly labour totals per job."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import week_start
from tallybeam.plans.people.payroll import decode_payroll
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.sheets import ParsedFeed
from tallybeam.storage.partitions import month_partition
from tallybeam.storage.warehouse import Warehouse, run_concurrently
from tallybeam.streaming.runner import (
    process_available_batches,
    files_per_batch,
    stage_source_once,
)
from tallybeam.streaming.sinks import add_to_totals, append_once, cached

_FEED = "payroll"
_KEYS = ("job_number", "employee_type", "week_start")

# Stored lines can contain characters that the text reader would treat as a line terminator or a byte order mark.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\ufeff": "%EF%BB%BF"}


def stream_payroll_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of the CSV files in ``landing_dir`` with the ``sheet_lines`` schema.

    A large file may land in parts, in a directory named ``file_name=<name>``. Each line is one record. Lines
    are read as text and parsed later, so that rejected lines are preserved verbatim. ``line_no`` is always null.
    """
    lines = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch(spark, landing_dir)
    ).text(landing_dir)
    file_name = F.col(
        "file_name" if "file_name" in lines.columns else "_metadata.file_name"
    )
    return lines.select(
        file_name.cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(_FEED).alias("feed"),
        F.col("value").alias("content"),
    )


def ingest_payroll_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append a stream of lines to ``raw/payroll_lines`` and fold them into ``prepared/weekly_labour``."""
    weekly_totals = warehouse.table(
        "prepared/weekly_labour", month_partition("week_start")
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = ParsedFeed.parse(batch_df, _FEED)
        decoded = decode_payroll(parsed.accepted).drop("line_no")
        with_week_start = decoded.withColumn("week_start", week_start("date_worked"))
        writes = (
            partial(
                append_once,
                warehouse.path("rejected/payroll_lines"),
                parsed.rejected.drop("line_no"),
                batch_id,
            ),
            partial(
                append_once, warehouse.path("raw/payroll_lines"), decoded, batch_id
            ),
            partial(
                add_to_totals,
                weekly_totals,
                with_week_start,
                _KEYS,
                ["hours", "wages"],
                batch_id,
            ),
        )
        with cached(parsed.lines):
            run_concurrently(batch_df.sparkSession, writes)

    return process_available_batches(lines, weekly_totals, apply_batch)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _write_as_files(sheet_lines: DataFrame, folder: str) -> None:
    """Write stored payroll lines as text, partitioned by file name. Line breaks are escaped and nulls become blank."""
    escaped = _apply_replacements(F.coalesce("content", F.lit("")), _ESCAPES.items())
    lines = sheet_lines.where(F.col("feed") == _FEED).select(
        "file_name", escaped.alias("value")
    )
    lines.hint("rebalance", "file_name").write.partitionBy("file_name").text(folder)


def _replay_payroll_lines(warehouse: Warehouse, source_dir: str) -> DataFrame:
    lines = stream_payroll_lines(
        warehouse.spark,
        stage_source_once(warehouse, source_dir, "sheet_lines", _write_as_files),
    )
    unescaped = _apply_replacements(
        F.col("content"),
        [(escape, char) for char, escape in reversed(_ESCAPES.items())],
    )
    return lines.withColumn("content", unescaped)


def stream_payroll_file_ingest(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest each new payroll file exactly once, and return the weekly hours and wages per job.

    If ``landing_dir`` is not given, the payroll files stored in ``sheet_lines`` are replayed.
    """
    warehouse = Warehouse(spark, settings)
    lines = (
        stream_payroll_lines(spark, landing_dir)
        if landing_dir
        else _replay_payroll_lines(warehouse, source_dir)
    )
    return ingest_payroll_lines(lines, warehouse)
