"""Registry of data products and their equivalent SQL queries."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallybeam.settings import Settings

_PACKAGE_DIR = Path(__file__).parent
_PRODUCT_PACKAGES = ("plans", "streaming", "models")

# Macros used in the SQL files, such as json_text(doc, 'Name'), mapped to (accepted JSON types, SQL result type).
_JSON_READERS = {
    "text": ("'VARCHAR'", "VARCHAR"),
    "flag": ("'BOOLEAN'", "BOOLEAN"),
    "id": ("'BIGINT', 'UBIGINT'", "BIGINT"),
    "amount": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DECIMAL(18, 2)"),
}


@cache
def products() -> dict[str, Callable[..., DataFrame]]:
    """Discover all entry points: public functions taking ``(spark, source_dir)``, excluding ``read_`` helpers."""
    modules = [
        module_info.name
        for package in _PRODUCT_PACKAGES
        for module_info in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"tallybeam.{package}."
        )
    ]
    return {
        name: function
        for module in (*modules, "tallybeam.refresh")
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def build_product(
    name: str, spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    """Run an entry point by name, passing ``settings`` only if it accepts that parameter."""
    product = products()[name]
    kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(product).parameters
        else {}
    )
    return product(spark, source_dir, **kwargs)


@cache
def _load_sql_statements() -> dict[str, str]:
    def expand_macro(match: re.Match) -> str:
        (accepted_types, result_type), arguments = _JSON_READERS[match[1]], match[2]
        return f"try_cast(if(json_type{arguments} IN ({accepted_types}), json_extract_string{arguments}, NULL) AS {result_type})"

    macro_pattern = re.compile(rf"json_({'|'.join(_JSON_READERS)})(\([^()]*\))")
    sql_files = _PACKAGE_DIR.rglob("*.sql")
    return {
        path.stem: macro_pattern.sub(
            expand_macro, path.read_text(encoding="utf-8").strip()
        )
        for path in sql_files
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_statements()


def get_product_sql(name: str) -> str:
    """Return a single DuckDB query that computes the product from the source tables with default settings.

    The ``.sql`` files reference each other by name; dependencies are prepended as CTEs in topological order.
    """
    statements = _load_sql_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements[current]))
            & set(statements)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]}\n)"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
