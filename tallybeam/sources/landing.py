"""Detect new source files for incremental loads.

Sync timestamps are not a reliable watermark: a row may arrive after others with the same or a later timestamp.
Files are identified by path, size and modification time, so a rewritten file also counts as new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_at() -> Column:
    """Return the modification time of a row's source file, in epoch milliseconds."""
    return F.unix_millis("_metadata.file_modification_time")


def file_metadata_columns() -> list[Column]:
    """Return the ``file`` and ``landed_at`` columns for rows read directly from files."""
    file_id = F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", landed_at()
    )
    return [file_id.alias("file"), landed_at().alias("landed_at")]


def list_landed_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``file_metadata_columns`` of each file currently under ``location``, without opening any."""
    return spark.read.load(location, "binaryFile", recursiveFileLookup=True).select(
        *file_metadata_columns()
    )


def get_earliest_landing_time(files: DataFrame) -> int | None:
    return files.agg(F.min("landed_at")).first()[0]


def filter_landed_since(source: DataFrame, since_ms: int | None) -> DataFrame:
    """Return rows from files landed at or after ``since_ms``, or no rows if it is None. Earlier files are pruned."""
    return source.where(landed_at() >= F.lit(since_ms).cast("bigint"))
