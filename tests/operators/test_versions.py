from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tallybeam.operators.versions import (
    get_latest_versions,
    filter_not_deleted,
    get_latest_batch,
    snapshot_as_of,
)
from tests.frames import executed_plan, create_df, collect_sorted_tuples


def test_get_latest_versions_keeps_ties_and_ignores_null_versions(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", None, "z"),
        ("b", None, "z"),
        (None, 1, "n"),
    ]
    df = create_df(spark, "key string, version int, body string", versions)
    assert collect_sorted_tuples(
        get_latest_versions(df, ["key"], "version"), "body"
    ) == [("n",), ("x",), ("y",)]
    assert collect_sorted_tuples(
        get_latest_versions(df, ["key"], "version", "body"), "body"
    ) == [("n",), ("y",)]


def test_get_latest_versions_drops_old_rows_before_the_shuffle(spark):
    df = spark.range(100, numPartitions=2).withColumn("key", F.col("id") % 3)
    pre_shuffle_plan = executed_plan(get_latest_versions(df, ["key"], "id")).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_snapshot_as_of_uses_inclusive_bounds(spark):
    as_of = datetime(2025, 10, 12)
    epsilon = timedelta(microseconds=1)
    intervals = [
        (1, as_of, as_of + epsilon),
        (2, as_of - epsilon, as_of),
        (3, as_of + epsilon, datetime.max),
        (4, as_of - epsilon, as_of - epsilon),
    ]
    history_df = create_df(
        spark, "id int, valid_from timestamp_ntz, valid_to timestamp_ntz", intervals
    )
    assert collect_sorted_tuples(
        snapshot_as_of(history_df, date(2025, 10, 12)), "id"
    ) == [(1,), (2,)]


def test_filter_not_deleted_drops_rows_with_null_deleted_flag(spark):
    assert collect_sorted_tuples(
        filter_not_deleted(
            create_df(spark, "deleted boolean", [(True,), (False,), (None,)])
        )
    ) == [(False,)]


def test_get_latest_batch_returns_all_rows_in_the_batch(spark):
    df = create_df(
        spark, "file string, at int", [("a", 5), ("b", 1), ("b", 9), ("c", None)]
    )
    assert collect_sorted_tuples(get_latest_batch(df, "file", F.col("at"))) == [
        ("b", 1),
        ("b", 9),
    ]
