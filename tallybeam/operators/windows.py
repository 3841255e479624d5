"""Window calculations over series that are too large for a single task.

A standard window sends an entire series, such as every posting of a job, to one task. This module
splits the series into blocks on its first sort column, usually the day, and runs three steps:

1. summary: reduce each block to one row, using partial aggregation before the shuffle;
2. carry: run a window over these few summaries to compute each block's carry-over from the other blocks;
3. finish: run a window within each block, starting from that carry-over.

The result matches the standard window, but no task needs more than one block of a series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, is_true, indicator
from tallybeam.functions.money import add_ignore_nulls, coalesce_zero
from tallybeam.operators.joins import skew_join
from tallybeam.operators.shuffles import repartition_by_row_count
from tallybeam.storage.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sort_key(*cols: str) -> Column:
    """Build a composite sort key that orders by ``cols`` with nulls last, for ``min_by`` and ``max_by``."""
    return F.struct(
        *(
            field
            for name in cols
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )


@dataclass(frozen=True)
class SeriesSpec:
    """A series partitioned by ``keys`` and ordered by ``block``, then ``within``, with nulls last."""

    keys: Sequence[str]
    block: str
    within: Sequence[str]

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, self.block]

    @property
    def across_blocks(self) -> WindowSpec:
        """The window spec for a DataFrame with one row per block."""
        return Window.partitionBy(*self.keys).orderBy(F.asc_nulls_last(self.block))

    @property
    def inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.block_keys).orderBy(
            *map(F.asc_nulls_last, self.within)
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into the three steps described in the module docstring."""

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column] = lambda carry_over, _: carry_over


def running_sum(value_col: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum through the current row. The result is null until the first non-null value."""
    return WindowMeasure(
        F.sum(value_col),
        lambda block_sum, blocks: F.sum(block_sum).over(preceding_frame(blocks)),
        lambda carry_over, rows: add_ignore_nulls(
            carry_over, F.sum(value_col).over(cumulative_frame(rows))
        ),
    )


def running_sum_by_block(value_col: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum through the end of the current block, so all its rows get the same value."""
    return WindowMeasure(
        F.sum(value_col),
        lambda block_sum, blocks: F.sum(block_sum).over(cumulative_frame(blocks)),
    )


def first_block_aggregate(agg_expr: Column) -> WindowMeasure:
    """Evaluate ``agg_expr`` over the first block of the series."""
    return WindowMeasure(
        agg_expr,
        lambda block_value, blocks: F.first(block_value).over(cumulative_frame(blocks)),
    )


def forward_fill(value_col: str, *order_by: str) -> WindowMeasure:
    """Fill nulls with the last preceding non-null value. ``order_by`` orders the rows within a block."""
    return WindowMeasure(
        F.max_by(value_col, F.when(F.isnotnull(value_col), sort_key(*order_by))),
        lambda block_value, blocks: F.last(block_value, ignorenulls=True).over(
            preceding_frame(blocks)
        ),
        lambda carry_over, rows: F.coalesce(
            F.last(value_col, ignorenulls=True).over(cumulative_frame(rows)), carry_over
        ),
    )


def running_max(value_col: str, series: SeriesSpec, *extra_cols: str) -> WindowMeasure:
    """Compute the running maximum as a struct of ``value_col`` and the ``extra_cols`` from the same row.

    The result is null until the first non-null value. Ties resolve to the earliest row.
    """
    position = sort_key(series.block, *series.within).alias("place")
    row = F.struct(value_col, *extra_cols).alias("row")
    peak = F.min(
        F.when(
            F.isnotnull(value_col),
            F.struct((-F.col(value_col)).alias("depth"), position, row),
        )
    )
    return WindowMeasure(
        peak,
        lambda block_peak, blocks: F.min(block_peak).over(preceding_frame(blocks)),
        lambda carry_over, rows: F.least(carry_over, peak.over(cumulative_frame(rows)))[
            "row"
        ],
    )


def apply_blocked_window(
    rows: DataFrame, series: SeriesSpec, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure to ``rows``."""
    summaries = rows.groupBy(*series.block_keys).agg(
        *(m.summary.alias(name) for name, m in measures.items())
    )
    carry_overs = summaries.withColumns(
        {
            name: m.carry(F.col(name), series.across_blocks)
            for name, m in measures.items()
        }
    )
    return spread(rows, carry_overs, series).withColumns(
        {
            name: m.finish(F.col(name), series.inside_block)
            for name, m in measures.items()
        }
    )


def spread(
    rows: DataFrame, block_values: DataFrame, series: SeriesSpec, row_count: int = 0
) -> DataFrame:
    """Add the columns of ``block_values`` (one row per block) to ``rows``, dropping rows with no matching block.

    The two inputs are unioned and shuffled together. Unlike a null-safe join, this leaves the result
    partitioned and sorted as ``series.inside_block`` requires. An estimated ``row_count`` for ``rows``,
    if given, determines the number of partitions.
    """
    value_cols = [
        name for name in block_values.columns if name not in series.block_keys
    ]
    block_structs = block_values.select(
        *series.block_keys, F.struct(*value_cols).alias("_own")
    )
    return (
        repartition_by_row_count(
            rows.unionByName(block_structs, allowMissingColumns=True),
            series.block_keys,
            row_count,
        )
        .withColumn(
            "_block", F.first("_own", ignorenulls=True).over(whole(series.inside_block))
        )
        .where(F.isnull("_own") & F.isnotnull("_block"))
        .select(*rows.columns, "_block.*")
    )


def with_run_number(
    rows: DataFrame, series: SeriesSpec, condition: Column, output_col: str
) -> DataFrame:
    """Number each series' runs of consecutive rows matching ``condition`` (gaps and islands), starting at 1.

    Other rows get null. A false condition ends a run, but a null one does not. Each block's summary records whether it
    starts and ends in a run and how many runs start inside it, which is enough to merge runs across block boundaries.
    """
    is_match = F.col("_meets")
    prev_match = F.col("_previous")
    flagged = rows.withColumn("_meets", condition)
    flagged = flagged.withColumn(
        "_previous",
        F.last(is_match, ignorenulls=True).over(preceding_frame(series.inside_block)),
    )
    summary = F.struct(
        F.bool_or(is_match & prev_match.isNull()).alias("opens"),
        F.count_if(is_match & ~prev_match).alias("inside"),
        F.max_by(
            is_match, F.when(is_match.isNotNull(), sort_key(*series.within))
        ).alias("closes"),
    )

    def compute_carry_over(block_summary: Column, window: WindowSpec) -> Column:
        in_run = is_true(
            F.last(block_summary["closes"], ignorenulls=True).over(
                preceding_frame(window)
            )
        )
        new_runs = block_summary["inside"] + indicator(block_summary["opens"] & ~in_run)
        return F.struct(
            in_run.alias("is_running"),
            coalesce_zero(F.sum(new_runs).over(preceding_frame(window))).alias("runs"),
        )

    def compute_run_number(carry_over: Column, window: WindowSpec) -> Column:
        run_start_flag = indicator(
            is_match & ~F.coalesce(prev_match, carry_over["is_running"])
        )
        return F.when(
            is_match,
            carry_over["runs"] + F.sum(run_start_flag).over(cumulative_frame(window)),
        )

    numbered = apply_blocked_window(
        materialize(flagged),
        series,
        **{output_col: WindowMeasure(summary, compute_carry_over, compute_run_number)},
    )
    return numbered.drop("_meets", "_previous")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, avoiding the single task of an unpartitioned window.

    The output of a distributed sort is materialized to fix each row's partition and position within it.
    The row number is that position plus the row counts of all preceding partitions.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_rows = sorted_rows.withColumn(
        "_partition", F.shiftright("_id", _ROW_OFFSET_BITS)
    )
    partition_counts = sorted_rows.groupBy("_partition").count()
    preceding_count = coalesce_zero(
        F.sum("count").over(preceding_frame(Window.orderBy("_partition")))
    )
    offsets = partition_counts.select("_partition", preceding_count.alias("_offset"))
    position = F.col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return skew_join(sorted_rows, offsets, "_partition").select(
        *rows.columns, (F.col("_offset") + position + 1).alias(output_col)
    )
