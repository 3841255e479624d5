"""Helpers for creating small test DataFrames and collecting results as plain tuples."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(rows, key=nulls_last)


def nulls_last(values: Iterable) -> list[tuple]:
    return [(value is None, value) for value in values]


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input, given as a single value or a tuple of column values."""
    rows = (value if isinstance(value, tuple) else (value,) for value in inputs)
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def scan_metric(df: DataFrame, metric_name: str) -> int:
    """Run the query and return a file scan metric. The plan must have no shuffles and must not have run before."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric_name)
        .value()
    )
