"""Step functions over time: each row is effective from its date until the start of the next row's date.

If several rows share a date, only the last takes effect. Rows with a null date sort last, which leaves
the last dated row before them with an unknown end; such a row never takes effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, is_true
from tallybeam.functions.dates import start_of_day, timestamp_ntz_literal
from tallybeam.operators.windows import (
    WindowMeasure,
    SeriesSpec,
    preceding_frame,
    forward_fill,
    cumulative_frame,
    apply_blocked_window,
    whole,
)

OPEN_END = datetime(9999, 12, 31, 23, 59, 59)
OPEN_VERSION_END = OPEN_END.replace(microsecond=999_000)


def lead_or_open_end(
    end_of_previous: Column, window: WindowSpec, open_end: Column
) -> Column:
    """Return the next row's ``end_of_previous``, even if null, or ``open_end`` for the last row."""
    is_last = F.lead(F.lit(True)).over(window).isNull()
    return F.when(is_last, open_end).otherwise(F.lead(end_of_previous).over(window))


def _interval_end(
    day: str, to_previous_end: Callable[[Column], Column], open_end: Column
) -> WindowMeasure:
    return WindowMeasure(
        F.max(day),
        lambda block_day, block_window: lead_or_open_end(
            to_previous_end(block_day), block_window, open_end
        ),
        lambda block_end, row_window: lead_or_open_end(
            to_previous_end(F.col(day)), row_window, block_end
        ),
    )


def minute_before(day: ColumnOrName) -> Column:
    return start_of_day(day) - F.expr("INTERVAL 1 MINUTE")


def minute_before_next(day: str) -> WindowMeasure:
    """End each interval at 23:59 on the date before the next row's ``day``, the series' block column."""
    return _interval_end(day, minute_before, timestamp_ntz_literal(OPEN_END))


def day_before_next(day: str) -> WindowMeasure:
    """End each interval on the date before the next row's ``day``, the series' block column."""
    return _interval_end(day, lambda start: F.date_sub(start, 1), F.lit(date.max))


def is_covered(has_step: Column, series: SeriesSpec) -> Column:
    """Check whether any interval of a step function covers the day, in a table with one row per block.

    ``has_step`` marks the days on which the function has rows. Together with ``forward_fill_step_value``,
    this replaces a point-in-interval join without comparing every point of a key with every interval.
    """
    day = F.col(series.block)
    full_window = whole(series.across_blocks)
    step_day = F.when(has_step, day)
    end_is_known = ~F.bool_or(is_true(has_step) & day.isNull()).over(full_window)
    return is_true(
        (day >= F.min(step_day).over(full_window))
        & (end_is_known | (day < F.max(step_day).over(full_window)))
    )


def forward_fill_step_value(
    value: Column, has_step: Column, series: SeriesSpec
) -> Column:
    """Forward-fill the latest step's ``value``, even if null, over the days that the step function covers."""
    latest_step = F.last(
        F.when(has_step, F.struct(value.alias("value"))), ignorenulls=True
    )
    return F.when(
        is_covered(has_step, series),
        latest_step.over(cumulative_frame(series.across_blocks))["value"],
    )


def as_of_join(
    points: DataFrame,
    at: Column,
    history: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
) -> DataFrame:
    """Join each point to the ``history`` row with the same key that was valid at time ``at``.

    The match is the most recently started row, ordered by ``valid_from`` and then ``tie_breaker``. If there is none,
    or its ``valid_to`` has passed, the history columns are null. Points and history are unioned, sorted and
    forward-filled, which avoids comparing each point with every history row of its key.
    """
    version = F.struct(*(name for name in history.columns if name not in keys))
    version_starts = history.dropna(subset=list(keys)).select(
        *keys,
        F.col("valid_from").alias("_at"),
        F.col(tie_breaker).alias("_tie"),
        version.alias("_version"),
    )
    merged = points.withColumn("_at", at).unionByName(
        version_starts, allowMissingColumns=True
    )
    series = SeriesSpec(keys, "_day", ["_at", "_tie"])
    latest = forward_fill("_version", *series.within)
    return (
        apply_blocked_window(
            merged.withColumn("_day", F.to_date("_at")), series, _latest=latest
        )
        .where(F.isnull("_version"))
        .withColumn(
            "_valid",
            F.when(F.col("_at") <= F.col("_latest.valid_to"), F.col("_latest")),
        )
        .select(*points.columns, "_valid.*")
    )


def build_scd2_history(
    versions: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table, collapsing consecutive versions with the same values in ``tracked_cols``.

    ``time_col`` must be non-null and unique within a key. Each row is valid until one millisecond before
    the next, and the last is ``active``. Runs are first detected within each day. Only a day's first and last
    runs can merge with other days, so only those two go through the window over the whole key.
    """
    timestamp = F.col(time_col)
    state = F.struct(*tracked_cols)
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    runs = (
        versions.withColumn("_day", F.to_date(time_col))
        .withColumn("_previous", F.lag(state).over(day_window))
        .where(~state.eqNullSafe(F.col("_previous")))
        .withColumns(
            {
                "_opens_day": F.isnull("_previous"),
                "_next_in_day": F.lead(time_col).over(day_window),
            }
        )
        .withColumn(
            "_inner_day",
            F.when(~F.col("_opens_day") & F.isnotnull("_next_in_day"), F.col("_day")),
        )
    )
    boundary_window = Window.partitionBy(*keys, "_inner_day")
    is_continuation = F.col("_opens_day") & state.eqNullSafe(
        F.lag(state).over(boundary_window.orderBy(time_col))
    )
    first_change = F.when(F.col("_continues"), F.col("_next_in_day")).otherwise(
        timestamp
    )
    next_start = F.coalesce(
        "_next_in_day",
        F.min(first_change).over(
            preceding_frame(boundary_window.orderBy(timestamp.desc()))
        ),
    )
    return (
        runs.withColumn("_continues", is_continuation)
        .withColumn("_next", next_start)
        .where(~F.col("_continues"))
        .select(
            *keys,
            timestamp.alias("valid_from"),
            F.coalesce(
                F.col("_next") - F.expr("INTERVAL 1 MILLISECOND"),
                timestamp_ntz_literal(OPEN_VERSION_END),
            ).alias("valid_to"),
            F.isnull("_next").alias("active"),
            *tracked_cols,
        )
    )
