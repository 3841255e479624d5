"""One-to-one matching of lines from two ledgers by equal keys and a date tolerance.

Each left line, in order, is matched to the first unmatched right line within the tolerance. All lines have the same
tolerance, so this greedy algorithm finds a maximum matching (Glover, 1967). It is sequential, but lines on the same
day are interchangeable:

1. A range-partitioned sort assigns global row numbers, which are consecutive within each key, side and day.
2. The algorithm runs over each key's days rather than its lines, allocating a range of right row numbers to each left day.
3. Each left line derives its match's row number from its own, and an equi-join looks up that line.

A task processes at most one row per day of a key, so a million identical postings cost no more than a million distinct ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.operators.joins import skew_join
from tallybeam.operators.windows import with_global_row_number

_MATCH_RANGE_SCHEMA = "struct<_day date, _shift long, _stop long>"


def match_one_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    id_col: str,
    tolerance_days: int,
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for matches with equal ``keys`` and dates at most ``tolerance_days`` apart.

    ``id_col`` must be unique within each side. Lines are matched in order of ``date_col``, then ID. A line with a null
    in any of these columns stays unmatched.
    """
    if tolerance_days < 0:
        raise ValueError(f"the tolerance must not be negative, as {tolerance_days} is")
    match_cols = (*keys, F.col(date_col).alias("_day"), F.col(id_col).alias("_line"))
    combined = left.select(*match_cols, F.lit(True).alias("_is_left")).union(
        right.select(*match_cols, F.lit(False))
    )
    lines = with_global_row_number(
        combined.dropna(),
        [*map(F.col, (*keys, "_is_left", "_day", "_line"))],
        "_number",
    )

    left_lines = skew_join(
        lines.where("_is_left"),
        _stretches(lines, keys, tolerance_days),
        [*keys, "_day"],
        "inner",
    )
    match_number = F.col("_number") + F.col("_shift")
    left_lines = left_lines.where(match_number < F.col("_stop")).select(
        F.col("_line").alias("left_id"), match_number.alias("_number")
    )
    right_lines = lines.where(~F.col("_is_left")).select(
        F.col("_line").alias("right_id"), "_number"
    )
    return left_lines.join(right_lines, "_number").drop("_number")


def _stretches(lines: DataFrame, keys: Sequence[str], tolerance_days: int) -> DataFrame:
    """Compute each left day's match range. A line matches its row number plus ``_shift``, if that is below ``_stop``."""
    daily_counts = lines.groupBy(*keys, "_is_left", "_day").agg(
        F.min("_number").alias("first"), F.count("*").alias("count")
    )
    tolerance_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("_day"))
        .rangeBetween(-tolerance_days, tolerance_days)
    )
    is_right = ~F.col("_is_left")
    demand = F.struct(
        "_day",
        "first",
        "count",
        F.min(F.when(is_right, F.col("first"))).over(tolerance_window).alias("lowest"),
        F.max(F.when(is_right, F.col("first") + F.col("count")))
        .over(tolerance_window)
        .alias("beyond"),
    )
    demands = daily_counts.withColumn("_demand", demand).where(
        F.col("_is_left") & F.isnotnull("_demand.lowest")
    )
    sorted_demands = demands.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_demand")).alias("_demands")
    )
    return sorted_demands.select(
        *keys,
        F.inline(
            F.aggregate(
                "_demands",
                F.array().cast(f"array<{_MATCH_RANGE_SCHEMA}>"),
                _allocate_match_range,
            )
        ),
    )


def _allocate_match_range(served: Column, demand: Column) -> Column:
    """Append a day's range, starting at the later of the previous range's end and the first right line in tolerance."""
    start = F.greatest(F.try_element_at(served, F.lit(-1))["_stop"], demand["lowest"])
    stop = F.least(start + demand["count"], demand["beyond"])
    return F.array_append(
        served,
        F.struct(demand["_day"], start - demand["first"], stop).cast(
            _MATCH_RANGE_SCHEMA
        ),
    )
