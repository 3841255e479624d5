"""Pivot rows, aggregate strings into lists, and union feeds with different schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType


def pivot_fixed(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    agg_func: Callable[[Column], Column],
    labels: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, aggregating ``value_col`` into a column for each listed label.

    ``labels`` maps output column names to values of ``pivot_col``. A key with no matching label gets a row of nulls.
    """
    aggs = (
        agg_func(F.when(F.col(pivot_col) == label, F.col(value_col))).alias(name)
        for name, label in labels.items()
    )
    return df.groupBy(*keys).agg(*aggs)


def concat_sorted_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, separator: str = ","
) -> DataFrame:
    """Concatenate each key's distinct non-null strings in code point order.

    The output columns are ``<value_col>_list`` and ``<value_col>_count``. Range partitioning splits a long list
    into consecutive chunks that are sorted and concatenated in separate tasks, so the final aggregation only
    concatenates a few chunks per key.
    """
    return (
        build_sorted_chunks(df, keys, value_col, separator)
        .groupBy(*keys)
        .agg(
            F.sum("_size").alias(f"{value_col}_count"),
            F.array_join(
                F.sort_array(F.collect_list("_chunk"))["text"], separator
            ).alias(f"{value_col}_list"),
        )
    )


def build_sorted_chunks(
    df: DataFrame, keys: Sequence[str], value_col: str, separator: str
) -> DataFrame:
    """Concatenate sorted distinct values into one row per key and range partition.

    ``_size`` is the value count, and ``_chunk`` is a struct of the first value and the concatenated text.
    """
    partitioned = (
        df.select(*keys, value_col)
        .where(F.isnotnull(value_col))
        .distinct()
        .repartitionByRange(*keys, value_col)
    )
    text = F.array_join(F.sort_array(F.collect_list(value_col)), separator)
    return partitioned.groupBy(*keys, F.spark_partition_id().alias("_task")).agg(
        F.count("*").alias("_size"),
        F.struct(F.min(value_col).alias("first"), text.alias("text")).alias("_chunk"),
    )


def union_feeds(schema: str, *feeds: DataFrame) -> DataFrame:
    """Union feeds under a declared schema, matching columns by name.

    Missing columns are filled with nulls, and undeclared columns are dropped. A column whose
    type would have to be narrowed or reinterpreted raises ``TypeError``.
    """
    target_schema = StructType.fromDDL(schema)
    return reduce(
        DataFrame.union, (_conform_to_schema(feed, target_schema) for feed in feeds)
    )


def _conform_to_schema(feed: DataFrame, target_schema: StructType) -> DataFrame:
    actual_types = {field.name: field.dataType for field in feed.schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in target_schema
        if field.name in actual_types
        and not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise TypeError(
            f"feed does not fit the declared schema: {'; '.join(mismatches)}"
        )
    return feed.to(target_schema)


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        return actual.scale == declared.scale and actual.precision <= declared.precision
    return actual == declared
