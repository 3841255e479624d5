"""Schema drift detection for field-operations JSON documents.

The data products read only declared keys and parse unexpected values as null, so a renamed key or a type change
to string would go unnoticed. Profiling the JSON paths and types exposes these changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybeam.functions import is_true
from tallybeam.functions.dates import month_start
from tallybeam.operators.joins import skew_join
from tallybeam.operators.json_paths import NULL, flatten_json, last_of_repeated_keys
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize

_PROFILE_KEYS = ("feed", "month_start", "path", "json_type")


def profile_json_paths(ops_feed: DataFrame) -> DataFrame:
    """Count values and the documents containing them by feed, ingestion month, path and type, including duplicates.

    Each document is counted by its first value in a group, so a task keeps two counters per group and no
    per-document state.
    """
    documents = ops_feed.select(
        "feed", month_start("synced").alias("month_start"), "payload"
    )
    values = flatten_json(documents, "payload", shape_only=True, mark_first=True)
    counts = F.count("*").alias("value_count"), F.count_if("is_first").alias(
        "document_count"
    )
    return values.groupBy(*_PROFILE_KEYS).agg(*counts)


def with_drift_flags(profile: DataFrame) -> DataFrame:
    """Flag added paths, removed paths and type mismatches.

    A path's first and last months are flagged unless they are also the feed's. Its expected type is its most
    frequent non-null type, with ties broken alphabetically. Dynamic keys can give a feed an unbounded number of
    paths, so feed-level month ranges use an aggregation and windows never span more than one path.
    """
    month = F.col("month_start")
    is_non_null = F.col("json_type") != NULL
    feed_bounds = profile.groupBy("feed").agg(
        F.min(month).alias("feed_first"), F.max(month).alias("feed_last")
    )
    path_window = Window.partitionBy("feed", "path")
    type_window = Window.partitionBy("feed", "path", "json_type")
    path_bounds = {
        "path_first": F.min(month).over(path_window),
        "path_last": F.max(month).over(path_window),
    }
    expected_type = F.min(
        F.when(is_non_null, F.struct(-F.col("of_type"), "json_type"))
    ).over(path_window)["json_type"]
    return (
        skew_join(profile, feed_bounds, "feed")
        .withColumns(path_bounds)
        .withColumn("of_type", F.sum("value_count").over(type_window))
        .select(
            *profile.columns,
            is_true(
                (month == F.col("path_first")) & (month > F.col("feed_first"))
            ).alias("is_new"),
            is_true((month == F.col("path_last")) & (month < F.col("feed_last"))).alias(
                "vanishes"
            ),
            is_true(is_non_null & (F.col("json_type") != expected_type)).alias(
                "is_mistyped"
            ),
        )
    )


def ops_feed_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each feed's JSON paths and types by month, flagging added keys, removed keys and type changes."""
    with last_of_repeated_keys(spark):
        profile = materialize(
            profile_json_paths(read_source(spark, source_dir, "ops_feed"))
        )
    return with_drift_flags(profile)
