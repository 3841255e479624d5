"""Filters for tables with soft deletes, version history or multiple batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.functions.dates import timestamp_ntz_literal
from tallybeam.operators.joins import skew_join


def filter_not_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows. Rows where ``deleted`` is null are also dropped."""
    return df.where(~F.col("deleted"))


def filter_current_versions(history: DataFrame) -> DataFrame:
    """Return the current versions in a history table."""
    return history.where(F.col("active"))


def snapshot_as_of(history: DataFrame, at: date | datetime) -> DataFrame:
    """Return the versions valid at a point in time. Both validity bounds are inclusive."""
    return history.where(
        timestamp_ntz_literal(at).between(F.col("valid_from"), F.col("valid_to"))
    )


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str, *tie_breakers: str
) -> DataFrame:
    """Return the latest rows per key, ranked by ``version_col`` and then ``tie_breakers``, all descending.

    Remaining ties are all kept, and null versions are excluded. Spark also applies the ``rank`` filter
    before the shuffle, so only each partition's latest rows are shuffled for a key with many versions.
    """
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_last, (version_col, *tie_breakers))
    )
    ranked = df.where(F.col(version_col).isNotNull()).withColumn(
        "_rank", F.rank().over(window)
    )
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def semi_join_latest_version(
    df: DataFrame, all_versions: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the rows of ``df`` that match their key's maximum non-null ``version_col`` in ``all_versions``.

    Unlike ``get_latest_versions``, this uses a join, which Spark can split even if most rows of a hot key tie.
    It costs a second scan, though only of the key and version columns.
    """
    max_versions = (
        all_versions.where(F.isnotnull(version_col))
        .groupBy(*keys)
        .agg(F.max(version_col).alias(version_col))
    )
    return skew_join(
        df, max_versions, [*keys, version_col], "left_semi", nulls_match=True
    )


def get_latest_batch(df: DataFrame, batch_col: str, recency: Column) -> DataFrame:
    """Return all rows of the batch (a file or file date) with the maximum non-null ``recency``."""
    return df.where(
        F.col(batch_col) == df.select(F.max_by(batch_col, recency)).scalar()
    )
