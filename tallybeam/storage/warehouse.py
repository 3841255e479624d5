"""The warehouse directory layout for one target.

``raw/``       cleaned tables, each from a single source system
``prepared/``  tables that reports read
``reports/``   results saved from the command line
``changes/``   row-level diffs between two versions of a table
``lookup/``    postings indexed for point lookups by job or invoice
``exports/``   input directories for the CRM, procurement and payroll systems, as plain Parquet or CSV
``archive/``   superseded exports
``rejected/``  invalid input records, with the rejection reason
``models/``    trained models and their holdout scores
``state/``     state that incremental and streaming jobs need in order to resume
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tallybeam.settings import Settings
from tallybeam.storage.files import Folder
from tallybeam.storage.scratch import new_scratch_path
from tallybeam.storage.tables import Table

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 6

_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# A null marker that never occurs in the data stops Spark from reading quoted empty strings as null.
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV, "multiLine": True, "nullValue": "\0"}}


class Warehouse:
    """Access to the tables of the target configured in ``settings``."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.root = f"{(settings.output_dir or new_scratch_path(spark, 'warehouse')).rstrip('/')}/{settings.target}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, partition: Column | None = None) -> Table:
        return Table(self.spark, self.path(name), partition)

    def publish(
        self, name: str, df: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, partition)
        table.replace(df)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish independent tables concurrently and return them in input order."""
        return run_concurrently(
            self.spark, (partial(self.publish, name, df) for name, df in tables.items())
        )

    def export(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the plain directory ``exports/<name>`` with ``df`` and read it back.

        Files are written to a staging directory and then moved, so the downstream system never sees a partial
        export. The previous export is moved to ``archive/<name>``.
        """
        root = Folder(self.spark, self.root)
        export_dir = f"exports/{name}"
        staging_dir = f"state/exports/{uuid4().hex}"
        df.write.save(
            self.path(staging_dir), file_format, **_WRITE_OPTIONS[file_format]
        )
        if root.has(export_dir):
            archived_versions = filter(
                str.isdigit, Folder(self.spark, self.path(f"archive/{name}")).names()
            )
            root.move(
                export_dir,
                f"archive/{name}/{max(map(int, archived_versions), default=0) + 1:08d}",
            )
        root.move(staging_dir, export_dir)
        return self.spark.read.load(
            self.path(export_dir), file_format, df.schema, **_READ_OPTIONS[file_format]
        )

    def export_all(self, exports: Mapping[str, DataFrame]) -> list[DataFrame]:
        return run_concurrently(
            self.spark, (partial(self.export, name, df) for name, df in exports.items())
        )


def publish(
    name: str, df: DataFrame, settings: Settings, partition: Column | None = None
) -> DataFrame:
    """Publish a job's single output table and read it back."""
    return Warehouse(df.sparkSession, settings).publish(name, df, partition)


def export(
    name: str, df: DataFrame, settings: Settings, file_format: str = "parquet"
) -> DataFrame:
    """Write a job's single export and read it back."""
    return Warehouse(df.sparkSession, settings).export(name, df, file_format)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
