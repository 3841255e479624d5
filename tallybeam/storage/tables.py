"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory, using standard Spark partitioning. A small numbered JSON file under
``_commits`` then maps every partition to its current directory, and readers use the latest commit. A job
that fails partway therefore leaves the table unchanged. Files are never overwritten or deleted, so concurrent
readers are unaffected. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybeam.storage.files import Folder

log = logging.getLogger(__name__)

# The high-water mark of a feed: a batch id or an ISO timestamp.
Position = int | str

PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot.

    ``folders`` maps partitions to directories, relative to the table so that a warehouse can be moved or copied.
    ``stamp`` records what the table was built from, for use by later runs.
    """

    folders: dict[str, str]
    schema: dict
    position: Position | None
    stamp: str | None


@dataclass(frozen=True)
class Clustering:
    """A file layout for data skipping: sorted by ``columns``, in small row groups with Bloom filters."""

    columns: tuple[str, ...]
    row_group_bytes: int

    @property
    def options(self) -> dict[str, int | bool]:
        return {
            "parquet.block.size": self.row_group_bytes,
            "parquet.bloom.filter.adaptive.enabled": True,
            **{f"parquet.bloom.filter.enabled#{name}": True for name in self.columns},
            # Parquet omits Bloom filters for dictionary-encoded columns, and a dictionary costs far more to read.
            **{f"parquet.enable.dictionary#{name}": False for name in self.columns},
        }


class Table:
    """A versioned table stored in its own directory.

    Writers supply a low-cardinality ``partition`` expression and, optionally, a ``clustering`` within each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition: Column | None = None,
        clustering: Clustering | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self._partition = None if partition is None else _partition_dir_name(partition)
        self._clustering = clustering
        self._commits = Folder(spark, f"{location}/_commits")
        self._version = 0

    def version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so exponential search avoids a full listing."""
        stride = 1
        while stride:
            if self._commits.has(_commit_file_name(self._version + stride)):
                self._version += stride
                stride *= 2
            else:
                stride //= 2
        return self._version

    def commit(self, version: int | None = None) -> Commit | None:
        """Return the commit for ``version`` (the latest by default), or None if it does not exist."""
        file_name = _commit_file_name(version or self.version())
        return (
            Commit(**json.loads(self._commits.read_text(file_name)))
            if self._commits.has(file_name)
            else None
        )

    def exists(self) -> bool:
        return self.version() > 0

    def position(self) -> Position | None:
        """Return the high-water mark of the latest commit, from which an incremental job resumes."""
        commit = self.commit()
        return commit.position if commit else None

    def has_stamp(self, stamp: str, version: int | None = None) -> bool:
        commit = self.commit(version)
        return commit is not None and commit.stamp == stamp

    def has_applied(self, position: Position) -> bool:
        high_water_mark = self.position()
        return high_water_mark is not None and position <= high_water_mark

    def folders(self) -> dict[str, str]:
        """Return the current data directory of each partition."""
        return {
            name: self._resolve(folder)
            for name, folder in self._published().folders.items()
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        if self._partition is None:
            return {_DEFAULT_PARTITION}
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """The whole table, or only the named partitions; as it is now, or as an earlier ``version`` had it."""
        commit = self._published(version)
        schema = StructType.fromJson(commit.schema)
        folders = [
            folder
            for name, folder in commit.folders.items()
            if partitions is None or name in partitions
        ]
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._resolve, folders))

    def read_partitioned(self) -> DataFrame:
        """Read the table with each row's partition in the string column ``part``.

        Filters and joins on that column benefit from partition pruning, including dynamic pruning at run time.
        """
        commit = self._published()
        if not commit.folders.keys() - {_DEFAULT_PARTITION}:
            return self.read().withColumn(PARTITION_COLUMN, F.lit(_DEFAULT_PARTITION))
        folders = [self._resolve(folder) for folder in commit.folders.values()]
        # Partitions may come from different writes, so partition discovery must ignore the per-write directories.
        options = {
            "basePath": folders[0].rsplit("/", 2)[0],
            "ignoreInvalidPartitionPaths": True,
        }
        schema = StructType.fromJson(commit.schema).add(PARTITION_COLUMN, "string")
        return self.spark.read.schema(schema).options(**options).parquet(*folders)

    def replace(
        self,
        df: DataFrame,
        position: Position | None = None,
        stamp: str | None = None,
        gather: bool = False,
    ) -> None:
        """Overwrite the table with ``df``. Set ``gather`` to rebalance first if each task spans many partitions."""
        self._commit(
            Commit(self._write(df, gather), df.schema.jsonValue(), position, stamp)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        position: Position | None = None,
        stamp: str | None = None,
        gather: bool = True,
    ) -> None:
        """Make ``rows`` the content of the named partitions. The others are neither read nor written.

        Without ``gather``, the rows are written by the tasks that they are in.
        """
        commit = self.commit()
        base_version = self._version
        unchanged_folders = {}
        if commit is not None:
            stored_dtypes = {
                field.name: field.dataType.simpleString()
                for field in StructType.fromJson(commit.schema)
            }
            if dict(df.dtypes) != stored_dtypes:
                raise ValueError(
                    f"{self.location} has the columns {stored_dtypes}, not {dict(df.dtypes)}"
                )
            unchanged_folders = {
                name: folder
                for name, folder in commit.folders.items()
                if name not in partitions
            }
        new_folders = self._write(df, gather=gather)
        if unexpected := new_folders.keys() - partitions:
            raise ValueError(
                f"rows for {self.location} lie outside the named partitions, in {sorted(unexpected)}"
            )
        self._commit(
            Commit(
                unchanged_folders | new_folders, df.schema.jsonValue(), position, stamp
            ),
            base_version,
        )

    def mirror(self, source: Table) -> None:
        """Shallow-clone the current snapshot of ``source`` into this table, without copying data files."""
        commit = source._published()
        rel_path = posixpath.relpath(source.location, self.location)
        self._commit(
            replace(
                commit,
                folders={
                    name: f"{rel_path}/{folder}"
                    for name, folder in commit.folders.items()
                },
            )
        )

    def expired_folders(self, versions_kept: int = 2) -> list[str]:
        """List directories not referenced by the last ``versions_kept`` commits, for a retention job to delete."""
        latest = self.version()
        retained = (
            self._published(version)
            for version in range(max(latest - versions_kept, 0) + 1, latest + 1)
        )
        referenced = {
            folder.split("/")[0]
            for commit in retained
            for folder in commit.folders.values()
        }
        data_folders = (
            name
            for name in Folder(self.spark, self.location).names()
            if name[:8].isdigit()
        )
        return [
            self._resolve(name)
            for name in data_folders
            if int(name[:8]) <= latest and name not in referenced
        ]

    def _published(self, version: int | None = None) -> Commit:
        commit = self.commit(version)
        if commit is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return commit

    def _resolve(self, folder: str) -> str:
        location = self.location
        while folder.startswith("../"):
            location = posixpath.dirname(location)
            folder = folder.removeprefix("../")
        return f"{location}/{folder}"

    def _write(self, df: DataFrame, gather: bool = False) -> dict[str, str]:
        """Write new data files. ``gather`` adds a shuffle to avoid small files; large partitions are still split."""
        folder = f"{self.version() + 1:08d}-{uuid4().hex[:8]}"
        path = self._resolve(folder)
        if self._partition is None:
            df.write.parquet(path)
            return {_DEFAULT_PARTITION: folder}
        df = df.withColumn(PARTITION_COLUMN, self._partition)
        if gather or self._clustering:
            df = df.hint("rebalance", PARTITION_COLUMN)
        writer = df.write
        if self._clustering:
            writer = df.sortWithinPartitions(
                PARTITION_COLUMN, *self._clustering.columns
            ).write
            writer = writer.options(**self._clustering.options)
        writer.parquet(path, partitionBy=PARTITION_COLUMN)
        partition_dirs = (
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        )
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs}

    def _commit(self, commit: Commit, base_version: int | None = None) -> None:
        """Publish a commit. If ``base_version`` is given, fail if another writer has committed since that version."""
        version = (self.version() if base_version is None else base_version) + 1
        self._commits.add_text(_commit_file_name(version), json.dumps(asdict(commit)))
        log.info("published version %d of %s", version, self.location)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def _partition_dir_name(partition: Column) -> Column:
    """Sanitize a value for a path. Values differing only in unsafe characters share a partition, as do null and empty."""
    sanitized = F.regexp_replace(partition.cast("string"), "[^0-9A-Za-z-]", "_")
    return F.coalesce(F.nullif(sanitized, F.lit("")), F.lit("none"))


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
