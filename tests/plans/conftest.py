from __future__ import annotations

from collections.abc import Callable

import pytest

from tallybeam.catalog import products
from tests.frames import collect_sorted_tuples


@pytest.fixture
def given(spark, sources) -> Callable:
    """Provide a helper that writes source tables and returns a function to run a product and collect selected columns."""

    def write_sources(**tables: list[dict]) -> Callable:
        source_dir = sources(**tables)
        return lambda product, columns="*": collect_sorted_tuples(
            products()[product](spark, source_dir), *columns.split()
        )

    return write_sources
