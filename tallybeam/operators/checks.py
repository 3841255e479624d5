"""Data-quality checks that work on any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.functions.money import add_ignore_nulls, cast_to_total_type, total


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def summarise_change_impact(
    before: DataFrame, after: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return per-group row counts for two versions of a table, and the number of IDs missing from ``after``."""
    tagged = before.select(group_col, id_col, F.lit(True).alias("_old")).union(
        after.select(group_col, id_col, F.lit(False))
    )
    counts_by_id = tagged.groupBy(group_col, id_col).agg(
        F.count_if("_old").alias("rows_before"),
        F.count_if(~F.col("_old")).alias("rows_after"),
    )
    return counts_by_id.groupBy(group_col).agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.count_if(F.col("rows_after") == 0).alias("ids_lost"),
    )


def find_rows_by_key(
    tables: Mapping[str, DataFrame], key: str, value: str
) -> DataFrame:
    """Return rows where ``key`` equals ``value`` across same-schema tables, with the table name as ``source``."""
    matches = (
        df.where(F.col(key) == value).select(F.lit(name).alias("source"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, matches)


def reconcile(ledgers: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compare the ``amount`` totals of two named ledgers by key.

    Each side keeps its own columns, ``<key>_<name>`` and ``<name>_amount``, which are null when the key
    exists only on the other side. Null keys never match. ``variance`` is the first total minus the second.
    The ledgers are unioned and aggregated together, which produces their full outer join in a single shuffle.
    """
    first, second = ledgers
    combined = (
        ledgers[first]
        .select(*keys, "amount", F.lit(True).alias("_is_first"))
        .union(ledgers[second].select(*keys, "amount", F.lit(False)))
    )
    sides = {first: F.col("_is_first"), second: ~F.col("_is_first")}
    null_key_side = F.when(reduce(or_, map(F.isnull, keys)), F.col("_is_first"))
    totals = combined.groupBy(*keys, null_key_side).agg(
        *(F.bool_or(is_side).alias(f"_has_{name}") for name, is_side in sides.items()),
        *(
            total(F.when(is_side, F.col("amount"))).alias(f"{name}_amount")
            for name, is_side in sides.items()
        ),
    )

    def build_side_columns(name: str) -> list[Column]:
        side_keys = (
            F.when(F.col(f"_has_{name}"), F.col(key)).alias(f"{key}_{name}")
            for key in keys
        )
        return [*side_keys, F.col(f"{name}_amount")]

    variance = cast_to_total_type(
        add_ignore_nulls(F.col(f"{first}_amount"), -F.col(f"{second}_amount"))
    )
    return totals.select(
        *build_side_columns(first),
        *build_side_columns(second),
        variance.alias("variance"),
    )
