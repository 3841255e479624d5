"""Range lookups against manually maintained band tables, which may contain overlaps or gaps.

A sweep over the band boundaries first builds disjoint ranges that cover every amount exactly once. A lookup then
cannot duplicate rows and needs no aggregation to choose a band, and gaps and overlaps can be queried directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.functions import is_true
from tallybeam.functions.money import cast_to_total_type
from tallybeam.operators.joins import skew_join
from tallybeam.operators.overlaps import interval_join
from tallybeam.operators.windows import cumulative_frame
from tallybeam.storage.scratch import materialize

_CENT = Decimal("0.01")
_LIMIT_COLUMNS = ("lower_limit", "upper_limit")


def build_disjoint_ranges(
    bands: DataFrame,
    keys: Sequence[str],
    rank_col: str,
    also_for: DataFrame | None = None,
) -> DataFrame:
    """For each key, split all whole-cent amounts into maximal ranges covered by the same set of bands.

    A band spans ``lower_limit`` through ``upper_limit``, and a range ``from_amount`` through ``to_amount``; null means
    unbounded in both. Each range has a ``band_count`` and the remaining columns of the covering band with the lowest
    ``rank_col``, which are null in a gap. Bands with a null key or reversed limits are ignored. A key in ``also_for``
    with no bands yields a single unbounded gap.
    """
    lower, upper = map(F.col, _LIMIT_COLUMNS)
    bands = materialize(bands.dropna(subset=list(keys)).where(~is_true(lower > upper)))
    all_keys = (
        bands.select(*keys)
        if also_for is None
        else bands.select(*keys).union(also_for.select(*keys).dropna())
    )
    boundaries = (
        bands.select(
            *keys,
            cast_to_total_type(lower).alias("from_amount"),
            F.lit(1).alias("_change"),
        )
        .union(
            bands.where(upper.isNotNull()).select(
                *keys, cast_to_total_type(upper + _CENT), F.lit(-1)
            )
        )
        .union(all_keys.select(*keys, F.lit(None), F.lit(0)))
    )
    amount_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("from_amount"))
    intervals = (
        boundaries.groupBy(*keys, "from_amount")
        .agg(F.sum("_change").alias("_change"))
        .select(
            *keys,
            "from_amount",
            cast_to_total_type(F.lead("from_amount").over(amount_window) - _CENT).alias(
                "to_amount"
            ),
            F.sum("_change").over(cumulative_frame(amount_window)).alias("band_count"),
        )
    )
    # Every amount in a range matches the same bands, so join on one representative amount.
    ranges = materialize(
        intervals.withColumn(
            "_amount",
            F.coalesce("from_amount", "to_amount", cast_to_total_type(F.lit(0))),
        )
    )
    matches = interval_join(
        ranges.select(*keys, "_amount"),
        bands,
        keys,
        "_amount",
        *_LIMIT_COLUMNS,
        null_is_open=True,
    )
    band_struct = F.struct(*bands.drop(*keys, *_LIMIT_COLUMNS).columns)
    selected_bands = matches.groupBy(*keys, "_amount").agg(
        F.min_by(band_struct, rank_col).alias("_band")
    )
    return materialize(
        skew_join(ranges, selected_bands, [*keys, "_amount"]).select(
            *intervals.columns, "_band.*"
        )
    )


def band_lookup(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to the range from ``build_disjoint_ranges`` that contains its ``amount_col`` value.

    The range columns are null if the amount is null or the key has no ranges; ``how="inner"`` drops such rows.
    """
    return interval_join(
        df, ranges, keys, amount_col, "from_amount", "to_amount", how, null_is_open=True
    )
