"""Compute running balances for every calendar period from sparse movements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.functions.money import coalesce_zero
from tallybeam.operators.windows import cumulative_frame


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last`` with an interval of ``step``."""

    first: Column
    last: Column
    step: Column


def running_balances(
    movements: DataFrame,
    keys: Sequence[str],
    period_col: str,
    calendar: Calendar,
    balance_cols: Mapping[str, str],
) -> DataFrame:
    """Return one row per key and calendar period, with net movements and closing balances.

    ``movements`` must have at most one row per key and period. ``balance_cols`` maps each balance column
    to the movement column it accumulates. A row with a null period only ensures its key is in the output.

    Balances are computed on the sparse rows, then each row is exploded to fill the gap until the next one.
    This avoids a cross join with the calendar and never shuffles the much larger dense table.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(period_col))
    with_bounds = movements.withColumns(
        {"_first": calendar.first, "_last": calendar.last}
    )
    period_ranges = with_bounds.withColumns(
        {
            "_from": F.when(
                F.row_number().over(window) == 1, F.col("_first")
            ).otherwise(F.col(period_col)),
            "_to": F.coalesce(
                (F.lead(period_col).over(window) - calendar.step).cast("date"), "_last"
            ),
            **{
                name: F.sum(movement_col).over(cumulative_frame(window))
                for name, movement_col in balance_cols.items()
            },
        }
    )
    dense = period_ranges.where(F.col("_from") <= F.col("_to")).withColumn(
        "_period",
        F.explode(F.sequence("_from", F.greatest("_from", "_to"), calendar.step)),
    )
    is_movement_period = F.col("_period") == F.col(period_col)
    has_balance = F.col("_period") >= F.col(period_col)
    return dense.select(
        *keys,
        F.col("_period").alias(period_col),
        *(
            coalesce_zero(F.when(is_movement_period, F.col(name))).alias(name)
            for name in balance_cols.values()
        ),
        *(
            coalesce_zero(F.when(has_balance, F.col(name))).alias(name)
            for name in balance_cols
        ),
    )
