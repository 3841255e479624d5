"""Check that blocked windows give the same results as a sequential scan of each full series."""

from datetime import date, datetime, time, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallybeam.operators import intervals, windows
from tallybeam.operators.periods import Calendar, running_balances
from tests.frames import create_df, nulls_last, collect_sorted_tuples

SERIES = windows.SeriesSpec(["key"], "day", ["id"])
SCHEMA = "key string, day date, id int, value bigint"


def random_rows(seed):
    rng = Random(seed)
    days = [None, *(date(2025, 3, day) for day in (1, 2, 3, 9, 10, 20))]
    keys = [None, "hot", "hot", "hot", "hot", "hot", "a", "b", "c", "d"]
    return [
        (rng.choice(keys), rng.choice(days), row_id, rng.choice([None, None, -3, 0, 5]))
        for row_id in range(90)
    ]


def group_by_series(rows):
    return [
        list(series)
        for _, series in groupby(sorted(rows, key=nulls_last), key=lambda row: row[0])
    ]


def non_null_values(rows):
    return [row[3] for row in rows if row[3] is not None]


def sum_or_null(rows):
    return sum(non_null_values(rows)) if non_null_values(rows) else None


def expected_end_time(series, index):
    if index + 1 == len(series):
        return intervals.OPEN_END
    next_start = series[index + 1][1]
    return next_start and datetime.combine(next_start, time()) - timedelta(minutes=1)


@pytest.mark.parametrize("seed", range(3))
def test_blocked_window_matches_sequential_scan(spark, seed):
    rows = random_rows(seed)
    result_df = windows.apply_blocked_window(
        create_df(spark, SCHEMA, rows),
        SERIES,
        running=windows.running_sum("value"),
        through_day=windows.running_sum_by_block("value"),
        first_id=windows.first_block_aggregate(F.min("id")),
        filled=windows.forward_fill("value", "id"),
        end=intervals.minute_before_next("day"),
    )
    assert collect_sorted_tuples(result_df) == [
        (
            *row,
            sum_or_null(series[: index + 1]),
            sum_or_null(
                [
                    other
                    for other in series
                    if nulls_last(other[1:2]) <= nulls_last(row[1:2])
                ]
            ),
            series[0][2],
            [None, *non_null_values(series[: index + 1])][-1],
            expected_end_time(series, index),
        )
        for series in group_by_series(rows)
        for index, row in enumerate(series)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_forward_fill_step_value_matches_point_in_interval_lookup(spark, seed):
    daily_rows = list({row[:2]: row for row in random_rows(seed)}.values())
    effective_value = intervals.forward_fill_step_value(
        F.col("value"), F.col("id") % 2 == 0, SERIES
    )

    def get_value_as_of(series, day):
        steps = [row for row in series if row[2] % 2 == 0]
        step_intervals = (
            (step, expected_end_time(steps, index)) for index, step in enumerate(steps)
        )
        return next(
            (
                step[3]
                for step, end in step_intervals
                if day and step[1] and end and step[1] <= day <= end.date()
            ),
            None,
        )

    assert collect_sorted_tuples(
        create_df(spark, SCHEMA, daily_rows).select("key", "day", effective_value)
    ) == [
        (key, day, get_value_as_of(series, day))
        for series in group_by_series(daily_rows)
        for key, day, *_ in series
    ]


def test_as_of_join_returns_latest_started_version_if_still_valid(spark):
    rng = Random(1)
    keys = ["a", "a", "b", None]
    timestamps = [
        datetime(2025, 3, 8) + timedelta(hours=9 * step) for step in range(14)
    ]
    history = [
        (rng.choice(keys), *sorted(rng.choices(timestamps, k=2)), version)
        for version in range(16)
    ]
    points = [
        (key, as_of) for key in [*keys, "unknown"] for as_of in [*timestamps, None]
    ]

    def get_version_as_of(key, as_of):
        candidates = [
            (start, version, end)
            for version_key, start, end, version in history
            if key and version_key == key and as_of and start <= as_of
        ]
        return (
            max(candidates)[1] if candidates and as_of <= max(candidates)[2] else None
        )

    joined_df = intervals.as_of_join(
        create_df(spark, "key string, at timestamp_ntz", points),
        F.col("at"),
        create_df(
            spark,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, version int",
            history,
        ),
        ["key"],
        "version",
    )
    assert collect_sorted_tuples(joined_df, "key", "at", "version") == [
        (*point, get_version_as_of(*point)) for point in sorted(points, key=nulls_last)
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = windows.with_global_row_number(
        spark.range(1000, numPartitions=7), [F.desc("id")], "line"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_scd2_history_merges_unchanged_versions_within_and_across_days(spark, seed):
    rng = Random(seed)
    versions = [
        (
            key,
            datetime(2025, 1, 1) + timedelta(hours=hour),
            rng.choice([1, 1, 1, 2, None]),
        )
        for key, count in (("hot", 120), ("warm", 15), ("cold", 1))
        for hour in rng.sample(range(24 * 12), count)
    ]
    expected = []
    for series in group_by_series(versions):
        changes = [
            next(run) for _, run in groupby(series, key=lambda version: version[2])
        ]
        end_times = [
            *(change[1] - timedelta(milliseconds=1) for change in changes[1:]),
            intervals.OPEN_VERSION_END,
        ]
        expected += [
            (key, start, end, end.year == 9999, value)
            for (key, start, value), end in zip(changes, end_times)
        ]

    df = create_df(spark, "key string, at timestamp_ntz, value int", versions)
    assert (
        collect_sorted_tuples(
            intervals.build_scd2_history(df, ["key"], "at", ["value"])
        )
        == expected
    )


def test_running_balances_fill_every_month(spark):
    movements = [
        ("a", date(2025, 2, 1), 5),
        ("a", date(2025, 4, 1), -2),
        ("a", None, 0),
        (None, None, 0),
    ]
    months = Calendar(
        F.lit(date(2025, 1, 1)), F.lit(date(2025, 5, 1)), F.expr("INTERVAL 1 MONTH")
    )
    df = create_df(spark, "key string, month date, net int", movements)
    result_df = running_balances(df, ["key"], "month", months, {"balance": "net"})
    assert [
        (key, month.month, net, balance)
        for key, month, net, balance in collect_sorted_tuples(result_df)
    ] == [
        *zip("aaaaa", range(1, 6), [0, 5, 0, -2, 0], [0, 5, 5, 3, 3]),
        *((None, month, 0, 0) for month in range(1, 6)),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_running_max_returns_earliest_row_with_maximum_value(spark, seed):
    rows = [(*row[:3], row[3] and row[3] * (row[2] % 7)) for row in random_rows(seed)]
    running_max = windows.running_max("value", SERIES, "id", "day")

    def find_max_row(frame_rows):
        non_null_rows = [
            (value, row_id, day)
            for _, day, row_id, value in frame_rows
            if value is not None
        ]
        return max(non_null_rows, key=lambda row: row[0], default=None)

    assert collect_sorted_tuples(
        windows.apply_blocked_window(
            create_df(spark, SCHEMA, rows), SERIES, peak=running_max
        )
    ) == [
        (*row, find_max_row(series[: index + 1]))
        for series in group_by_series(rows)
        for index, row in enumerate(series)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_runs_continue_across_blocks_and_null_values(spark, seed):
    rows, run_numbers = random_rows(seed), {}
    for series in group_by_series(rows):
        groups = groupby(
            (row for row in series if row[3] is not None), key=lambda row: row[3] != 0
        )
        runs = (run for is_nonzero, run in groups if is_nonzero)
        run_numbers |= {
            row: number for number, run in enumerate(runs, 1) for row in run
        }
    numbered_df = windows.with_run_number(
        create_df(spark, SCHEMA, rows), SERIES, F.col("value") != 0, "run"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (*row, run_numbers.get(row)) for row in sorted(rows, key=nulls_last)
    ]
