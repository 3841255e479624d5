"""Skew-tolerant joins between large tables and keyed lookup data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate maximum number of output rows per salt bucket in ``salted_join``.
_ROWS_PER_SALT_BUCKET = 1_000_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``left`` and ``right`` on shared key columns, in a form that lets Spark split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A plain equi-join directly before or after
    an aggregation on the join key does not qualify, which leaves the hot key in a single task.
    A null-safe join partitions on different expressions, so it does qualify. Spark still decides
    whether ``right`` is small enough to broadcast instead.

    The result has the columns of ``left``, followed by the non-key columns of ``right``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        right = right.dropna(subset=keys)
    key_aliases = {key: f"_{key}_matched" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int = _ROWS_PER_SALT_BUCKET,
    how: str = "left",
) -> DataFrame:
    """Join like ``skew_join``, salting keys that have many rows on both sides.

    A many-to-many key has a small input but a large output, so AQE, which detects skew by input size,
    does not split it. Here each key is salted according to its output size. Both sides are read
    twice and should be materialized.
    """
    key_counts = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .join(right.groupBy(*keys).count(), list(keys))
    )
    required_buckets = F.least(
        F.ceil(F.col("_rows") / rows_per_piece * F.col("count")), "_rows"
    )
    hot_keys = key_counts.select(*keys, required_buckets.alias("_pieces")).where(
        F.col("_pieces") > 1
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    salted = skew_join(left, hot_keys, keys).withColumn(
        "_piece", F.pmod(F.xxhash64(*left.columns), num_buckets)
    )
    replicated = skew_join(right, hot_keys, keys).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return skew_join(
        salted.drop("_pieces"), replicated.drop("_pieces"), [*keys, "_piece"], how
    ).drop("_piece")


def semi_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, preserving duplicates."""
    keys = [on] if isinstance(on, str) else list(on)
    return skew_join(
        left, right.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is null or does not exist in ``right``."""
    keys = [on] if isinstance(on, str) else list(on)
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti")
