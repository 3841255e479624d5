"""Point-in-interval and interval-overlap range joins, where intervals may overlap.

Spark evaluates ``at BETWEEN start AND end`` by comparing every point of a key with every interval of that key. That is
the best plan when the key has only a few rows on one side. Hot keys, which have many rows on both sides, use
hierarchical bucketing instead, where each level's buckets are eight times as wide as those below:

1. Each interval is clipped to the range of its key's points, so open-ended intervals add no cost.
2. It is indexed at the single level whose bucket width is about its length, where it spans at most three buckets.
3. Each point probes its own bucket at every level that the key uses.

A point is therefore compared with an interval at most once, and only if it lies within a few interval lengths of it.
Buckets with many points and many intervals are salted across tasks. Bounds are inclusive. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampType,
)

from tallybeam.functions import is_true
from tallybeam.functions.dates import timestamp_ntz_literal
from tallybeam.operators.joins import skew_join, salted_join, anti_join
from tallybeam.storage.scratch import materialize

DIRECT_JOIN_MAX_ROWS = 32

_BITS_PER_LEVEL = 3
_FLOAT_DECIMALS = 6


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str = "valid_from",
    end: str = "valid_to",
    how: str = "inner",
    null_is_open: bool = False,
    few_rows: int = DIRECT_JOIN_MAX_ROWS,
) -> DataFrame:
    """Join each point to every interval of its key that contains ``at``. ``how="left"`` keeps unmatched points.

    The three columns may be dates, timestamps or numbers. An interval with a null bound matches nothing, as in SQL,
    unless ``null_is_open``. The inputs may share only key columns. Both are read more than once and should be
    materialized. ``few_rows`` is the per-key row threshold for a direct join and does not affect the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    valid_intervals = (
        intervals if null_is_open else intervals.dropna(subset=[start, end])
    )
    bucketed_join = partial(
        _bucketed_interval_join, keys=keys, at=at, start=start, end=end
    )
    matched = _hybrid_join(
        points,
        valid_intervals,
        keys,
        _is_within_interval(at, start, end),
        bucketed_join,
        few_rows,
    )
    if how == "inner":
        return matched
    matched = materialize(matched)
    return matched.unionByName(
        anti_join(points, matched, [*keys, at]), allowMissingColumns=True
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str = "valid_from",
    end: str = "valid_to",
    few_rows: int = DIRECT_JOIN_MAX_ROWS,
) -> DataFrame:
    """Join rows with the same key whose intervals overlap, using the intersection as the output interval.

    The result is a history table like its inputs, so joins can be chained. An interval that has a null bound, or
    ends before it starts, overlaps nothing. Otherwise this behaves like ``interval_join``.
    """
    left, right = (side.where(F.col(start) <= F.col(end)) for side in (left, right))
    right = right.withColumnsRenamed({start: "_start", end: "_end"})

    def join_on_later_start(left: DataFrame, right: DataFrame) -> DataFrame:
        """Match intervals where one starts within the other. Equal starts are counted on the left side only."""
        left_starts_later = _bucketed_interval_join(
            left, right, keys, start, "_start", "_end"
        )
        right_starts_later = _bucketed_interval_join(
            right, left, keys, "_start", start, end
        )
        return left_starts_later.unionByName(
            right_starts_later.where(F.col("_start") > F.col(start))
        )

    overlaps = (F.col(start) <= F.col("_end")) & (F.col("_start") <= F.col(end))
    pairs = _hybrid_join(left, right, keys, overlaps, join_on_later_start, few_rows)
    return pairs.withColumns(
        {start: F.greatest(start, "_start"), end: F.least(end, "_end")}
    ).drop("_start", "_end")


def bucket_candidates(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return each point-interval pair that shares a bucket once: all true matches, plus a few false positives."""
    common_type = (
        points.select(at)
        .union(intervals.select(F.coalesce(start, end)))
        .schema[0]
        .dataType
    )
    point_tick, start_tick, end_tick = (
        _to_monotonic_long(F.col(name), common_type) for name in (at, start, end)
    )
    encoded_points = points.where(F.isnotnull(at)).withColumn("_tick", point_tick)
    point_bounds = encoded_points.groupBy(*keys).agg(
        F.min("_tick").alias("_first"), F.max("_tick").alias("_last")
    )

    length_bits = F.floor(
        F.log2(
            (F.col("_last").cast("decimal(20,0)") - F.col("_first") + 1).cast("double")
        )
    )
    shift = F.least(
        F.ceil(length_bits / _BITS_PER_LEVEL) * _BITS_PER_LEVEL, F.lit(63)
    ).cast("int")
    bucketed_intervals = materialize(
        skew_join(intervals, point_bounds, keys, "inner")
        .withColumns(
            {
                "_first": F.greatest(start_tick, "_first"),
                "_last": F.least(end_tick, "_last"),
            }
        )
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("_shift", shift)
        .withColumn(
            "_bucket", F.explode(F.sequence(_bucket_id("_first"), _bucket_id("_last")))
        )
        .drop("_first", "_last")
    )
    levels = bucketed_intervals.select(*keys, "_shift").distinct()
    probes = skew_join(encoded_points, levels, keys, "inner").withColumn(
        "_bucket", _bucket_id("_tick")
    )
    return salted_join(
        probes, bucketed_intervals, [*keys, "_shift", "_bucket"], how="inner"
    ).drop("_tick", "_shift", "_bucket")


def _hybrid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    bucketed_join: Callable[[DataFrame, DataFrame], DataFrame],
    few_rows: int,
) -> DataFrame:
    """Join keys with at most ``few_rows`` rows on either side directly, and hot keys with ``bucketed_join``."""
    if conflicting_cols := sorted(set(left.columns) & set(right.columns) - set(keys)):
        raise ValueError(f"both sides have the columns {conflicting_cols}")
    left_hot_keys, right_hot_keys = (
        side.groupBy(*keys).count().where(F.col("count") > few_rows)
        for side in (left, right)
    )
    hot_keys = materialize(left_hot_keys.join(right_hot_keys, list(keys)).select(*keys))

    def join_directly(left: DataFrame, right: DataFrame) -> DataFrame:
        return skew_join(left, right, keys, "inner").where(condition)

    if hot_keys.isEmpty():
        return join_directly(left, right)
    direct_inputs = (
        skew_join(side, hot_keys, keys, "left_anti") for side in (left, right)
    )
    hot_inputs = (
        materialize(skew_join(side, hot_keys, keys, "left_semi"))
        for side in (left, right)
    )
    return join_directly(*direct_inputs).unionByName(bucketed_join(*hot_inputs))


def _bucketed_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    return bucket_candidates(points, intervals, keys, at, start, end).where(
        _is_within_interval(at, start, end)
    )


def _is_within_interval(at: str, start: str, end: str) -> Column:
    return (
        F.isnotnull(at)
        & ~is_true(F.col(at) < F.col(start))
        & ~is_true(F.col(at) > F.col(end))
    )


def _bucket_id(tick_col: str) -> Column:
    return F.expr(f"shiftright({tick_col}, _shift)")


def _to_monotonic_long(value: Column, data_type: DataType) -> Column:
    """Map a value to a monotonically non-decreasing long. It is only used for bucketing, so rounding is safe."""
    value = value.cast(data_type)
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    if isinstance(data_type, FractionalType):
        scale = (
            data_type.scale if isinstance(data_type, DecimalType) else _FLOAT_DECIMALS
        )
        return F.floor(value.cast("double") * 10.0**scale)
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value)
    return F.timestamp_diff(
        "MICROSECOND",
        timestamp_ntz_literal(date(1970, 1, 1)),
        value.cast("timestamp_ntz"),
    )
