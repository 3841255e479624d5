from pyspark.sql import functions as F

from tallybeam.operators.joins import skew_join, salted_join, semi_join, anti_join
from tests.comparison import assert_same_rows
from tests.frames import executed_plan, create_df, collect_sorted_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_null_safe_key_matching_is_opt_in(spark):
    df = create_df(spark, "key string", [("a",), ("a",), ("",), (None,)])
    lookup_df = create_df(spark, "key string, detail int", [("a", 1), (None, 2)])
    assert collect_sorted_tuples(skew_join(df, lookup_df, "key")) == [
        ("", None),
        ("a", 1),
        ("a", 1),
        (None, None),
    ]
    assert collect_sorted_tuples(skew_join(df, lookup_df, "key", nulls_match=True)) == [
        ("", None),
        ("a", 1),
        ("a", 1),
        (None, 2),
    ]
    assert collect_sorted_tuples(semi_join(df, lookup_df.union(lookup_df), "key")) == [
        ("a",),
        ("a",),
    ]
    assert collect_sorted_tuples(anti_join(df, lookup_df, "key")) == [("",), (None,)]


def test_skew_join_splits_skewed_partition_when_plain_join_does_not(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 500), 1) AS key", "xxhash64(id) AS payload"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in executed_plan(df.join(counts_df, "key", "left"))
    assert "skew=true" in executed_plan(skew_join(df, counts_df, "key"))


def test_salted_join_distributes_hot_key_and_matches_left_join(spark, configure):
    configure(
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    left_df = create_df(
        spark,
        "key string, x int",
        [*(("hot", x) for x in range(60)), ("a", 1), ("b", 1), (None, 1)],
    )
    right_df = create_df(
        spark,
        "key string, y int",
        [*(("hot", y % 40) for y in range(50)), ("a", 1), (None, 1)],
    )
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_piece=100)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 'hot'")
        .select("task")
        .distinct()
        .count()
        > 1
    )
