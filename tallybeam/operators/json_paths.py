"""Flatten JSON documents of unknown schema into values with their paths and types.

Each document is parsed once into a variant. Array functions then expand its objects and arrays breadth-first within
the same row, so document-level operations, such as detecting duplicate paths, need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallybeam.functions.text import map_literal_values
from tallybeam.operators.documents import parse_json_strict
from tallybeam.storage.scratch import materialize

INVALID = "invalid"
NULL = "null"
CONTAINER_TYPES = ("object", "array")

# Maps the first four letters of a variant's Spark type to its JSON type.
_SCALAR_TYPES = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": NULL,
}
_ALLOW_DUPLICATE_KEYS_CONFIG = "spark.sql.variant.allowDuplicateKeys"
# Number of levels expanded without computing a document's depth. This affects performance only.
_UNROLLED_LEVELS = 8


def flatten_json(
    rows: DataFrame, json_col: str, shape_only: bool = False, mark_first: bool = False
) -> DataFrame:
    """Flatten the JSON string column ``json_col`` into one row per value, at any depth.

    ``path`` is ``$`` for the root; object members append ``.key`` and array elements ``[index]``. ``json_type`` is
    object, array, string, number, boolean or null. ``value`` is the text of a string, number or boolean. With
    ``shape_only``, ``value`` is omitted and all elements of an array share a path ending in ``[]``.
    ``mark_first`` adds ``is_first``, which is true for exactly one value per document, path and type.

    If an object has duplicate keys, the last value is kept. Null input, or a string that is not exactly one JSON value
    within the limits of Spark's parser, produces a single row with path ``$`` and type invalid.

    The result is materialized, because the parser's duplicate-key setting must be enabled during evaluation. To
    materialize only a summary, call this and compute the summary inside ``last_of_repeated_keys``.
    """
    other_cols = [name for name in rows.columns if name != json_col]
    allows_duplicate_keys = (
        rows.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONFIG) == "true"
    )
    with last_of_repeated_keys(rows.sparkSession):
        collected = _collect_json_values(rows, json_col, shape_only)
        if mark_first:
            values = _explode_with_first_flag(collected, json_col)
        else:
            # The array is never empty. Without "outer", Spark would infer a non-empty filter that repeats the traversal.
            values = collected.select(*other_cols, F.inline_outer(json_col))
        return values if allows_duplicate_keys else materialize(values)


def _collect_json_values(rows: DataFrame, json_col: str, shape_only: bool) -> DataFrame:
    """Replace ``json_col`` with an array of its values. Only the current level is kept as variants.

    Looping over levels requires the depth up front, and Spark copies the accumulator on every iteration. The first
    levels are therefore unrolled into the query plan, and only deeper levels use a loop.
    """

    def has_pending_nodes(state: Column) -> Column:
        return F.size(state["level"]) > 0

    def collect_visited(state: Column) -> Column:
        return F.concat(state["above"], _describe_nodes(state["level"], shape_only))

    def expand_level(state: Column) -> Column:
        containers = F.filter(
            state["level"], lambda node: node["json_type"].isin(*CONTAINER_TYPES)
        )
        children = F.flatten(
            F.transform(containers, lambda node: _child_nodes(node, shape_only))
        )
        return F.when(
            has_pending_nodes(state),
            F.struct(collect_visited(state).alias("above"), children.alias("level")),
        ).otherwise(state)

    def expand_remaining(state: Column) -> Column:
        remaining_levels = F.when(
            has_pending_nodes(state), _depth(json_col) - _UNROLLED_LEVELS
        ).otherwise(0)
        return F.aggregate(
            F.array_repeat(F.lit(0), remaining_levels),
            state,
            lambda acc, _: expand_level(acc),
            collect_visited,
        )

    root_level = _bind_once(
        parse_json_strict(json_col), lambda root: F.array(_build_node(F.lit("$"), root))
    )
    fields = (
        "path string, json_type string"
        if shape_only
        else "path string, json_type string, value string"
    )
    initial_state = F.struct(
        F.array().cast(f"array<struct<{fields}>>").alias("above"),
        root_level.alias("level"),
    )
    traversed = rows.withColumn("_walk", initial_state)
    next_level = _bind_once(F.col("_walk"), expand_level)
    for _ in range(_UNROLLED_LEVELS):
        traversed = traversed.withColumn("_walk", next_level)
    return traversed.withColumn(
        json_col, _bind_once(F.col("_walk"), expand_remaining)
    ).drop("_walk")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Unlike ``transform``, this makes no copy."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def _depth(json_col: str) -> Column:
    """Return the maximum nesting depth, ignoring brackets inside strings; 0 for null."""
    without_escapes = F.regexp_replace(F.coalesce(json_col, F.lit("")), r"\\.", "")
    brackets = F.split(
        F.regexp_replace(without_escapes, r'(?:"[^"]*+"|[^"\[\]{}]++)++', ""), ""
    )

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["now"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("now"), F.greatest(depth, acc["most"]).alias("most")
        )

    return F.aggregate(
        brackets, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), update_depth
    )["most"]


def _build_node(path: Column, content: Column) -> Column:
    """Build a node struct. Shallow casts detect containers, as schema inference would traverse all their contents."""
    scalar_type = map_literal_values(
        F.substring(F.schema_of_variant(content), 1, 4), _SCALAR_TYPES
    )
    json_type = (
        F.when(content.try_cast(StructType()).isNotNull(), "object")
        .when(content.try_cast(ArrayType(StructType())).isNotNull(), "array")
        .otherwise(F.coalesce(scalar_type, F.lit(INVALID)))
    )
    return F.struct(
        path.alias("path"), json_type.alias("json_type"), content.alias("content")
    )


def _child_nodes(container: Column, shape_only: bool) -> Column:
    """Return the direct children of an object or array."""
    path = container["path"]
    content = container["content"]

    def build_member_node(entry: Column) -> Column:
        return _build_node(F.concat(path, F.lit("."), entry["key"]), entry["value"])

    def build_element_node(item: Column, index: Column) -> Column:
        return _build_node(
            F.concat(
                path,
                F.lit("["),
                F.lit("") if shape_only else index.cast("string"),
                F.lit("]"),
            ),
            item,
        )

    members = F.transform(
        F.map_entries(content.cast("map<string, variant>")), build_member_node
    )
    elements = F.transform(content.cast("array<variant>"), build_element_node)
    return F.when(container["json_type"] == "object", members).otherwise(elements)


def _describe_nodes(nodes: Column, shape_only: bool) -> Column:
    def get_scalar_value(node: Column) -> Column:
        return F.when(
            ~node["json_type"].isin(*CONTAINER_TYPES), node["content"].cast("string")
        )

    columns = [nodes["path"].alias("path"), nodes["json_type"].alias("json_type")]
    if not shape_only:
        columns.append(F.transform(nodes, get_scalar_value).alias("value"))
    return F.arrays_zip(*columns)


def _explode_with_first_flag(rows: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` and add ``is_first``. Sorting makes elements with the same path and type adjacent."""
    other_cols = [name for name in rows.columns if name != array_col]
    ordered = rows.withColumn(array_col, F.sort_array(array_col))
    shifted = F.slice(F.concat(F.array(F.lit(None)), array_col), 1, F.size(array_col))
    pairs = ordered.select(
        *other_cols,
        F.inline(F.arrays_zip(array_col, shifted)).alias("_value", "_previous"),
    )
    value = F.col("_value")
    previous = F.col("_previous")
    is_duplicate = value["path"].eqNullSafe(previous["path"]) & (
        value["json_type"] == previous["json_type"]
    )
    return pairs.select(*other_cols, "_value.*", (~is_duplicate).alias("is_first"))


@contextmanager
def last_of_repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow duplicate JSON keys, which Spark's variant parser otherwise rejects."""
    original_setting = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONFIG)
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONFIG, True)
    try:
        yield
    finally:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONFIG, original_setting)
