"""Comparing a product with its SQL, which DuckDB runs over the same files."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybeam.sources.tables import SCHEMAS


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def _row_multiset(table: pa.Table) -> Counter:
    """The rows with their multiplicities. Doubles are compared to eleven significant digits."""
    columns = (
        (
            [
                None if value is None else float(f"{value:.10e}")
                for value in column.to_pylist()
            ]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    )
    return Counter(zip(*columns))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Same column names, order and types, and the same rows in any order."""
    got = actual.toArrow()
    wanted = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, str(field.type)) for field in got.schema] == [
        (field.name, str(field.type)) for field in wanted.schema
    ]
    got_rows = _row_multiset(got)
    wanted_rows = _row_multiset(wanted)
    extra = got_rows - wanted_rows
    missing = wanted_rows - got_rows
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=str)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=str)[:2]}"
    )
