"""A table optimized for point lookups by key, avoiding a full scan.

Rows are hash-bucketed by their first key, and each bucket is a partition sorted by the keys. A small index, also
hash-bucketed, maps each value of each key to the buckets that contain it. A lookup therefore reads one index partition
and then only the matching buckets. Within those files, Parquet prunes row groups using min/max statistics for the
first key, and Bloom filters for the other keys, whose values are not clustered.

The index is committed last and records the version of the data table that it covers. A build that fails partway
therefore leaves the store unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.operators.joins import skew_join
from tallybeam.storage.partitions import hash_partition
from tallybeam.storage.scratch import materialize
from tallybeam.storage.tables import Clustering, Table

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 1 << 16


@dataclass(frozen=True)
class _IndexMetadata:
    """Build metadata stored in the index's commit stamp."""

    rows_version: int
    buckets: int
    built_from: str | None


class LookupStore:
    """An indexed table that supports lookups on any of the string columns in ``keys``."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.location = location
        self.keys = tuple(keys)
        self.rows = Table(spark, f"{location}/rows")
        self.index = Table(spark, f"{location}/index")

    def build(
        self,
        df: DataFrame,
        built_from: str | None = None,
        rows_per_bucket: int = 1 << 23,
        row_group_bytes: int = 4 << 20,
    ) -> None:
        """Rebuild the store from ``df``. Rows whose keys are all null are stored but not indexed."""
        num_buckets = min(
            max(ceil(df.count() / rows_per_bucket), _FEWEST_BUCKETS), _MOST_BUCKETS
        )
        bucket_id = hash_partition(F.coalesce(*self.keys), num_buckets)
        data_table = Table(
            self.spark,
            self.rows.location,
            bucket_id,
            Clustering(self.keys, row_group_bytes),
        )
        data_table.replace(df)

        metadata = _IndexMetadata(data_table.version(), num_buckets, built_from)
        entries = (
            data_table.read()
            .select(self._each_key(), bucket_id.alias("bucket"))
            .dropna()
            .distinct()
        )
        index_clustering = Clustering(("key_value",), row_group_bytes)
        index = Table(
            self.spark,
            self.index.location,
            hash_partition("key_value", num_buckets),
            index_clustering,
        )
        index.replace(entries, stamp=json.dumps(asdict(metadata)))

    def is_built_from(self, stamp: str) -> bool:
        return (
            self.index.exists()
            and self._edition(self.index.version()).built_from == stamp
        )

    def find(self, key: str, value: str) -> DataFrame:
        """Return the rows where column ``key`` equals ``value``."""
        if key not in self.keys:
            raise ValueError(f"the store finds rows by {self.keys}, not by {key!r}")
        request = self.spark.range(1).select(
            F.lit(key).alias("kind"), F.lit(value).alias("key_value")
        )
        return self._rows_near(request, F.col("key_value") == value).where(
            F.col(key) == value
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each distinct (``kind``, ``key_value``) request with its matching rows. ``kind`` is the key column."""
        requests = materialize(requests.select("kind", "key_value").distinct())
        candidates = self._rows_near(requests, F.lit(True)).select(
            self._each_key(), "*"
        )
        return skew_join(
            candidates.where(F.isnotnull("key_value")),
            requests,
            requests.columns,
            "left_semi",
        )

    def _rows_near(self, requests: DataFrame, index_filter: Column) -> DataFrame:
        """Read the buckets that the index maps the requests to. Only bucket ids are collected to the driver."""
        version = self.index.version()
        metadata = self._edition(version)
        entries = self.index.read(
            _collect_bucket_ids(
                requests, hash_partition("key_value", metadata.buckets)
            ),
            version,
        ).where(index_filter)
        matched_entries = entries.join(requests, requests.columns, "left_semi")
        return self.rows.read(
            _collect_bucket_ids(matched_entries, F.col("bucket")), metadata.rows_version
        )

    def _edition(self, version: int) -> _IndexMetadata:
        if not version:
            raise FileNotFoundError(
                f"no lookup store has been built at {self.location}"
            )
        return _IndexMetadata(**json.loads(self.index.commit(version).stamp))

    def _each_key(self) -> Column:
        key_structs = (
            F.struct(F.lit(key).alias("kind"), F.col(key).alias("key_value"))
            for key in self.keys
        )
        return F.inline(F.array(*key_structs))


def _collect_bucket_ids(df: DataFrame, bucket_expr: Column) -> set[str]:
    return {
        str(bucket_id) for (bucket_id,) in df.select(bucket_expr).distinct().collect()
    }
