"""Check that range joins match a nested-loop join, at a cost proportional to the output size."""

from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallybeam.operators.overlaps import bucket_candidates, interval_join, overlap_join
from tests.frames import create_df, nulls_last, collect_sorted_tuples

KEYS = ["hot"] * 6 + ["calm", None]
OFFSETS = [
    sign * 3**power + delta
    for sign in (-1, 1)
    for power in range(0, 30, 3)
    for delta in (0, 1)
]
TIMESTAMPS = [
    datetime(1970, 1, 1) + timedelta(microseconds=offset) for offset in OFFSETS
]
VALUES_BY_TYPE = {
    "timestamp_ntz": [*TIMESTAMPS, datetime(1970, 1, 1), datetime.min, datetime.max],
    "timestamp": [timestamp.replace(tzinfo=timezone.utc) for timestamp in TIMESTAMPS],
    "date": [date(1970, 1, 1) + timedelta(days) for days in (-99, -3, -1, 0, 1, 2, 50)],
    "long": [*OFFSETS, -(2**63), 2**63 - 1],
    "decimal(28,2)": [
        *(Decimal(offset) / 100 for offset in OFFSETS),
        Decimal(10**25),
        Decimal(10**25 + 1),
    ],
}


def random_rows(seed, count, *dtypes):
    rng = Random(seed)
    return [
        (
            rng.choice(KEYS),
            row_id,
            *(rng.choice([*VALUES_BY_TYPE[dtype], None]) for dtype in dtypes),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize(
    ("point_type", "end_type", "how", "null_is_open"),
    [
        ("date", "timestamp_ntz", "left", False),
        ("timestamp", "timestamp", "inner", False),
        ("long", "long", "inner", True),
        ("decimal(28,2)", "decimal(28,2)", "left", True),
    ],
)
def test_interval_join_matches_each_containing_interval_once(
    spark, point_type, end_type, how, null_is_open
):
    points = random_rows(0, 80, point_type) * 2
    intervals = random_rows(1, 150, end_type, end_type)

    def is_in_interval(value, start, end):
        is_comparable = value is not None and (null_is_open or None not in (start, end))
        return (
            is_comparable
            and (start is None or start <= value)
            and (end is None or value <= end)
        )

    expected = []
    for key, point_id, value in points:
        value = (
            datetime.combine(value, time()) if value and point_type == "date" else value
        )
        matches = [
            interval_id
            for interval_key, interval_id, *bounds in intervals
            if key and key == interval_key and is_in_interval(value, *bounds)
        ]
        expected += [
            (point_id, interval_id)
            for interval_id in matches or [None] * (how == "left")
        ]
    joined_df = interval_join(
        create_df(spark, f"key string, point int, at {point_type}", points),
        create_df(
            spark,
            f"key string, id int, valid_from {end_type}, valid_to {end_type}",
            intervals,
        ),
        ["key"],
        "at",
        how=how,
        null_is_open=null_is_open,
    )
    assert joined_df.columns == ["key", "point", "at", "id", "valid_from", "valid_to"]
    assert collect_sorted_tuples(joined_df, "point", "id") == sorted(
        expected, key=nulls_last
    )


@pytest.mark.parametrize("few_rows", [20, 1000])
def test_overlap_join_returns_each_overlapping_pair_once(spark, few_rows):
    left_rows, right_rows = (
        random_rows(seed, 120, "timestamp_ntz", "timestamp_ntz") for seed in (2, 3)
    )
    expected = [
        (left[1], right[1], max(left[2], right[2]), min(left[3], right[3]))
        for left, right in product(left_rows, right_rows)
        if None not in left + right
        and left[0] == right[0]
        and max(left[2], right[2]) <= min(left[3], right[3])
    ]
    schema = "key string, {} int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    input_dfs = create_df(spark, schema.format("one"), left_rows), create_df(
        spark, schema.format("other"), right_rows
    )
    joined_df = overlap_join(*input_dfs, ["key"], few_rows=few_rows).select(
        "one", "other", "valid_from", "valid_to"
    )
    assert (
        sorted(tuple(row.values()) for row in joined_df.toArrow().to_pylist())
        == expected
    )


def test_bucket_candidates_avoids_quadratic_comparisons_on_a_long_history(spark):
    points_df = spark.range(50_000).selectExpr("'hot' AS key", "id * 10 AS at")
    valid_to_expr = (
        "if(id >= 49990, 9e18, id * 10 + 25 + id % 3 * 40)::long AS valid_to"
    )
    intervals_df = spark.range(50_000).selectExpr(
        "'hot' AS key", "id * 10 AS valid_from", valid_to_expr
    )
    candidates_df = bucket_candidates(
        points_df, intervals_df, ["key"], "at", "valid_from", "valid_to"
    )
    candidate_count, match_count = candidates_df.selectExpr(
        "count(*)", "count_if(at BETWEEN valid_from AND valid_to)"
    ).first()
    assert match_count == sum(
        3 + 4 * (interval_id % 3) for interval_id in range(49_990)
    ) + sum(range(11))
    assert candidate_count < 5 * match_count


def test_fully_matching_hot_key_is_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    points_df = spark.range(8000).selectExpr("'hot' AS key", "id", "5 AS at")
    intervals_df = spark.range(4000).selectExpr(
        "'hot' AS key", "0 AS valid_from", "id + 5 AS valid_to"
    )
    partition_counts_df = (
        interval_join(points_df, intervals_df, ["key"], "at")
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in collect_sorted_tuples(partition_counts_df)]
    assert sum(sizes) == 8000 * 4000 and max(sizes) < 0.5 * sum(sizes)


def test_rejects_conflicting_columns_and_unsupported_join_types(spark):
    history_df = create_df(
        spark, "key string, id int, valid_from int, valid_to int", []
    )
    with pytest.raises(ValueError, match="'id'"):
        overlap_join(history_df, history_df, ["key"])
    with pytest.raises(ValueError, match="full"):
        interval_join(history_df, history_df, ["key"], "id", how="full")
