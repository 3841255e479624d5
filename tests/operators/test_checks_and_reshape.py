from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybeam.operators.checks import (
    summarise_change_impact,
    find_duplicate_keys,
    reconcile,
)
from tallybeam.operators.reshape import pivot_fixed, union_feeds
from tests.frames import create_df, collect_sorted_tuples


def test_find_duplicate_keys_supports_composite_keys(spark):
    df = create_df(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (None, 2), (None, 2), (None, 2)]
    )
    assert collect_sorted_tuples(find_duplicate_keys(df, ["a", "b"])) == [
        (1, 1, 2),
        (None, 2, 3),
    ]


def test_change_impact_counts_rows_and_dropped_ids(spark):
    before_df = create_df(
        spark, "team string, id int", [("x", 1), ("x", 1), ("x", 2), ("x", 2), ("y", 3)]
    )
    after_df = create_df(spark, "team string, id int", [("x", 1)])
    assert collect_sorted_tuples(
        summarise_change_impact(before_df, after_df, "team", "id")
    ) == [("x", 4, 1, 1), ("y", 1, 0, 1)]


def test_reconcile_compares_totals_without_matching_null_keys(spark):
    schema = "key string, amount decimal(18,2)"
    left_df = create_df(
        spark,
        schema,
        [("both", 3), ("both", 4), ("ours", 1), ("blank", None), (None, 10)],
    )
    right_df = create_df(spark, schema, [("both", 5), ("theirs", 2), (None, 10)])
    assert collect_sorted_tuples(
        reconcile({"ours": left_df, "theirs": right_df}, ["key"])
    ) == [
        ("blank", None, None, None, None),
        ("both", 7, "both", 5, 2),
        ("ours", 1, None, None, 1),
        (None, 10, None, None, 10),
        (None, None, "theirs", 2, -2),
        (None, None, None, 10, -10),
    ]


def test_pivot_keeps_keys_with_only_unlisted_labels(spark):
    df = create_df(
        spark,
        "key int, label string, value int",
        [(1, "A", 1), (1, "A", 2), (2, "a", 3)],
    )
    assert collect_sorted_tuples(
        pivot_fixed(df, ["key"], "label", "value", F.max, {"best": "A"})
    ) == [(1, 2), (2, None)]


def test_union_feeds_aligns_by_name_fills_missing_columns_and_widens_types(spark):
    feed_df = create_df(
        spark,
        "amount decimal(9,2), extra int, name string",
        [(Decimal("1.50"), 0, "a")],
    )
    union_df = union_feeds(
        "name string, amount decimal(18,2)",
        feed_df,
        create_df(spark, "name string", [("b",)]),
    )
    assert union_df.dtypes == [("name", "string"), ("amount", "decimal(18,2)")]
    assert collect_sorted_tuples(union_df) == [("a", Decimal("1.50")), ("b", None)]


@pytest.mark.parametrize("kind", ["decimal(28,2)", "decimal(18,4)", "string"])
def test_union_feeds_rejects_incompatible_column_types(spark, kind):
    with pytest.raises(TypeError, match="amount is"):
        union_feeds(
            "amount decimal(18,2)", create_df(spark, f"amount {kind}", [(None,)])
        )
