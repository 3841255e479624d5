"""Text expressions whose handling of nulls or punctuation differs from Spark's built-ins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, column

# Matches the position after whitespace, or after ASCII punctuation other than apostrophe, backtick and "=".
_WORD_START_PATTERN = r"(?<=[\p{IsWhite_Space}\p{Punct}&&[^'`=]])"
_NUMBER_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def head(text: ColumnOrName, length: int) -> Column:
    return F.substring(text, 1, length)


def right_chars(text: ColumnOrName, length: int) -> Column:
    return F.substring(text, -length, length)


def concat_ws_strict(
    separator: str, first: ColumnOrName, *others: ColumnOrName
) -> Column:
    """Concatenate the parts with ``separator``. Unlike ``concat_ws``, return null if any part is null."""
    return F.concat(
        first, *(expr for part in others for expr in (F.lit(separator), part))
    )


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each word. Unlike ``initcap``, treat punctuation as a word boundary too: "Smith-Jones L.L.C."."""
    words = F.split(F.lower(text), _WORD_START_PATTERN)
    return F.array_join(
        F.transform(words, lambda word: F.overlay(word, F.upper(head(word, 1)), 1, 1)),
        "",
    )


def is_number(text: ColumnOrName) -> Column:
    """Return whether the string is a plain number. A cast to double would also accept "NaN" and "12D"."""
    return column(text).rlike(_NUMBER_PATTERN)


def map_literal_values(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``value`` in a small literal map, returning null if the key is missing."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, column(value))
