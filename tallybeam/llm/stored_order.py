"""Recover the write order of a sorted table.

Spark reads a table's files largest first, so range-sorted rows come back with their ranges out of order.
The original order can be reconstructed from the file names and each row's index within its file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.operators.joins import skew_join
from tallybeam.operators.windows import cumulative_frame
from tallybeam.storage.scratch import materialize


def add_storage_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a zero-based row number that follows the write order of a Parquet table.

    Row numbers do not depend on how the table was split into files, and rows filtered out after the write leave
    gaps. Input that is not backed by Parquet files is materialized first. Only one row per file is sorted, and
    Spark broadcasts those rows if they are small enough.
    """
    try:
        with_position = _with_file_position(df, output_col)
    except AnalysisException:
        with_position = _with_file_position(materialize(df), output_col)
    file_row_counts = with_position.groupBy("file").agg(
        (F.max("place") + 1).alias("size")
    )
    # Sort by name length first: beyond 100,000 files, a longer name has a higher part number.
    file_offset = F.sum("size").over(
        cumulative_frame(Window.orderBy(F.length("file"), "file"))
    ) - F.col("size")
    with_offset = skew_join(
        with_position,
        materialize(file_row_counts.select("file", file_offset.alias("base"))),
        "file",
    )
    return with_offset.select(
        "row.*", (F.col("base") + F.col("place")).alias(output_col)
    )


def _with_file_position(df: DataFrame, drop_col: str) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.drop(drop_col).select(
        F.struct("*").alias("row"),
        metadata["file_name"].alias("file"),
        metadata["row_index"].alias("place"),
    )
