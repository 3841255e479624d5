"""Synthetic texts and vectors for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybeam.catalog import get_product_sql
from tests.frames import create_df

LONG_TEXT = " ".join(f"word{i % 50_021}" for i in range(250_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (5, "Ünïcödé 中文 😀 é \0 <|endoftext|>"),
    (-(2**63), LONG_TEXT),
    (None, "a row without an id"),
]
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "place",
    "lines",
    "line",
    "lost",
    "text_hash",
    "draw",
    "block",
    "end",
    "weight",
    "schedule",
    "label",
    "count",
    "it",
    "a.b",
    "score",
    "secrets",
    "n_lines",
    "token_ids",
    "target",
    "component_id",
    "kept",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def run_reference_sql(source_dir: str, product_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(
                str(Path(source_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(get_product_sql(product_name)).to_arrow_table()


def assert_extra_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that the extra columns of ``odd_documents`` are unchanged, except those the operator overwrites."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    preserved_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMN_NAMES if name not in replaced_columns
    ]
    assert {
        value for row in result_df.select(*preserved_columns).collect() for value in row
    } == {"own"}
