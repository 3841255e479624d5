"""Extract typed columns from JSON strings.

A product declares its schema as a mapping from column names to fields, such as
``{"paid_on": day("payment.DatePaid")}``. Only the declared keys are parsed. A value that is missing
or has the wrong JSON type, such as a quoted number, becomes null without affecting other fields.
Amounts keep full precision. All fields are null if the input is not exactly one complete JSON object,
or if a declared field holds an object with duplicate keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, is_true
from tallybeam.functions.dates import parse_date_prefix
from tallybeam.functions.money import AMOUNT_TYPE
from tallybeam.functions.text import concat_ws_strict

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Randomised so that a document cannot spoof the key and close the envelope it is parsed in.
_SENTINEL = f"_{uuid4().hex}"


@dataclass(frozen=True)
class Field:
    """A JSON field at a dotted ``path``, parsed as ``raw_type`` (leaves keep their JSON type) and then converted."""

    path: str
    convert: Callable[[Column], Column] = lambda raw: raw
    raw_type: str = "variant"


Fields = Mapping[str, Field]


def _make_variant_reader(
    spark_type: str, *json_types: str
) -> Callable[[Column], Column]:
    def read(raw: Column) -> Column:
        json_type = F.substring_index(F.schema_of_variant(raw), "(", 1)
        return F.when(
            json_type.isin(*json_types), F.try_variant_get(raw, "$", spark_type)
        )

    return read


def _variant_to_string(raw: Column) -> Column:
    """Extract a string variant, or null. Only strings cast to binary, which saves a type check on most fields."""
    return F.try_variant_get(raw, "$", "binary").cast("string")


def text(path: str) -> Field:
    return Field(path, _variant_to_string)


def identifier(path: str) -> Field:
    return Field(path, _make_variant_reader("bigint", "BIGINT"))


def number(path: str) -> Field:
    return Field(path, _make_variant_reader(AMOUNT_TYPE, "BIGINT", "DECIMAL", "DOUBLE"))


def flag(path: str) -> Field:
    return Field(path, _make_variant_reader("boolean", "BOOLEAN"))


def day(path: str) -> Field:
    return Field(path, lambda raw: parse_date_prefix(_variant_to_string(raw)))


def joined(path: str, separator: str, *keys: str) -> Field:
    """Declare a field that concatenates several string values of one object; null if any is missing."""
    raw_type = _build_raw_schema({key: text(key) for key in keys})
    return Field(
        path,
        lambda raw: concat_ws_strict(
            separator, *(_variant_to_string(raw[key]) for key in keys)
        ),
        raw_type,
    )


def person(path: str) -> Field:
    return joined(path, " ", "FirstName", "LastName")


def first_text(path: str) -> Field:
    """Declare a field that extracts the first element of a string array."""
    return Field(path, lambda raw: _variant_to_string(F.get(raw, 0)), "array<variant>")


def items(path: str, fields: Fields) -> Field:
    """Declare an array of objects, to be exploded by ``flatten`` with the same ``fields``."""
    return Field(path, raw_type=f"array<{_build_raw_schema(fields)}>")


def extract_json_fields(df: DataFrame, json_col: str, fields: Fields) -> DataFrame:
    """Replace the JSON string column ``json_col`` with one column per field.

    ``from_json`` is the faster parser, but it returns partial results for truncated documents and
    discards a whole array if one element has the wrong type. The few records it flags as corrupt are
    reparsed as variants, which handle both cases correctly.
    """
    wrapped = _wrap_with_sentinel(json_col)
    schema = f"{_SENTINEL} array<{_build_raw_schema({**fields, _SENTINEL: Field(_SENTINEL, raw_type='boolean')})}>"
    parsed = df.withColumn(
        "_fast", F.from_json(wrapped, f"{schema}, flaw string", _STRICT_JSON_OPTIONS)
    )
    fast = F.col("_fast")
    fallback = F.try_variant_get(F.try_parse_json(wrapped), "$", f"struct<{schema}>")
    envelope = F.when(fast["flaw"].isNull(), fast[_SENTINEL]).otherwise(
        fallback[_SENTINEL]
    )
    other_cols = [name for name in df.columns if name != json_col]
    # The generator blocks predicate pushdown. Without it, a filter on any field would parse the JSON again.
    exploded = parsed.select(
        *other_cols, F.explode(F.array(envelope)).alias("_envelope")
    )
    body = F.when(_is_single_json_value(F.col("_envelope")), F.get("_envelope", 0))
    return exploded.withColumn("_body", body).select(
        *other_cols, *_build_field_columns("_body", fields)
    )


def flatten(
    df: DataFrame, array_col: str, fields: Fields, position_col: str | None = None
) -> DataFrame:
    """Explode ``array_col`` into one row per element, optionally adding its zero-based index as ``position_col``."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, F.posexplode(array_col).alias("_position", "_element")
    )
    index_cols = [F.col("_position").alias(position_col)] if position_col else []
    return exploded.select(
        *other_cols, *index_cols, *_build_field_columns("_element", fields)
    )


def parse_object_or_array(json_col: ColumnOrName, fields: Fields) -> Column:
    """Parse either a JSON array of objects or a single object into an array for ``flatten``."""
    element_schema = _build_raw_schema(fields)
    parsed = F.try_parse_json(_wrap_with_sentinel(json_col))
    as_array, as_object = (
        F.try_variant_get(parsed, f"$.{_SENTINEL}[0]", schema)
        for schema in (f"array<{element_schema}>", element_schema)
    )
    is_single_value = F.try_variant_get(
        parsed, f"$.{_SENTINEL}[1].{_SENTINEL}", "boolean"
    )
    return F.when(
        is_single_value, F.coalesce(as_array, F.array_compact(F.array(as_object)))
    )


def parse_json_strict(json_col: ColumnOrName) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one well-formed JSON value."""
    envelope = F.try_variant_get(
        F.try_parse_json(_wrap_with_sentinel(json_col)),
        f"$.{_SENTINEL}",
        "array<variant>",
    )

    def unwrap(parts: Column) -> Column:
        return F.when(
            F.try_variant_get(F.get(parts, 1), f"$.{_SENTINEL}", "boolean"),
            F.get(parts, 0),
        )

    # Bind the envelope to a lambda variable so that the JSON is parsed once for both references.
    return F.transform(F.array(envelope), unwrap)[0]


def is_json_object(json_col: ColumnOrName) -> Column:
    """Check whether the string is exactly one well-formed JSON object."""
    parsed = F.from_json(
        _wrap_with_sentinel(json_col),
        f"{_SENTINEL} array<struct<{_SENTINEL} boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return is_true(
        F.regexp_like(json_col, F.lit(r"\A\s*\{"))
        & _is_single_json_value(parsed[_SENTINEL])
    )


def _wrap_with_sentinel(json_col: ColumnOrName) -> Column:
    """Wrap the document in an array ending in a sentinel, because Spark's parsers ignore trailing content."""
    return F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )


def _is_single_json_value(envelope: Column) -> Column:
    """Check that the sentinel is the second element, which means exactly one JSON value precedes it."""
    return F.get(envelope, 1)[_SENTINEL]


def _build_field_columns(parent: str, fields: Fields) -> list[Column]:
    return [
        field.convert(F.col(f"{parent}.{field.path}")).alias(name)
        for name, field in fields.items()
    ]


def _build_raw_schema(fields: Fields) -> str:
    tree: dict = {}
    for field in fields.values():
        *parents, key = field.path.split(".")
        subtree = tree
        for parent in parents:
            subtree = subtree.setdefault(parent, {})
        subtree[key] = field.raw_type
    return _build_struct_ddl(tree)


def _build_struct_ddl(tree: dict) -> str:
    field_ddls = (
        f"`{key}` {_build_struct_ddl(value) if isinstance(value, dict) else value}"
        for key, value in tree.items()
    )
    return f"struct<{', '.join(field_ddls)}>"
