"""LSM-style store of line hashes, kept as sorted runs with levelled compaction. Uses only built-in Spark functions.

A run is a Parquet table of ``line_hash``, ``n_documents`` and ``keeper``, bucketed and sorted by the hash. All
runs use the same bucketing, so Spark can sort-merge join a batch against them, and compact them, without
shuffling existing data. Runs are immutable, and a batch is committed only once its manifest of runs is written,
so an interrupted job can safely retry the batch.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.storage.files import Folder

_RUN_SCHEMA = "line_hash binary, n_documents long, keeper long"
# Each task sorts and merges one bucket. This many entries use about 250 MB per task.
_LINES_PER_BUCKET = 4_000_000


class Run(NamedTuple):
    name: str
    level: int
    batches: int


class LineRunStore:
    """Sorted runs stored in a folder, either newly created or reopened from an earlier session.

    Level 0 has one run per batch, and each higher level has a single run. Level ``n`` is compacted into the next
    once it holds ``fanout ** (n + 1)`` batches, so the number of runs is logarithmic in the number of batches.
    A new store gets enough buckets for ``expected_lines`` in total, and at least as many as the session's shuffle
    partitions. An existing store keeps its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fanout: int = 3,
        expected_lines: int = 0,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._fanout = fanout
        target_buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            -(-expected_lines // _LINES_PER_BUCKET),
        )
        self._buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        self.runs: list[Run] = []
        while self._folder.has(manifest_name := f"runs-{self.batches + 1}.json"):
            manifest = json.loads(self._folder.read_text(manifest_name))
            self._buckets = manifest["buckets"]
            self.runs = [Run(*run) for run in manifest["runs"]]

    @property
    def batches(self) -> int:
        return sum(run.batches for run in self.runs)

    def add(self, lines_df: DataFrame) -> None:
        """Add a batch of ``line_hash`` and ``doc_id`` rows. Its documents must not appear in any earlier batch.

        The ``keeper`` of a new line is the largest ``doc_id`` in the batch that contains it. For lines already in
        the store, only the document count increases.
        """
        doc_lines_df = lines_df.select(
            "line_hash", F.col("doc_id").cast("long")
        ).distinct()
        batch_df = doc_lines_df.groupBy("line_hash").agg(
            F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
        )
        new_lines_df = batch_df.drop("n_documents")
        for run in self.runs:
            new_lines_df = new_lines_df.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        run_df = batch_df.drop("keeper").join(
            new_lines_df.hint("merge"), "line_hash", "left"
        )

        runs = self._compact([*self.runs, self._write(run_df, level=0, batches=1)])
        self._folder.add_text(
            f"runs-{self.batches + 1}.json",
            json.dumps({"buckets": self._buckets, "runs": runs}),
        )
        self.runs = runs

    def totals(self) -> DataFrame:
        """Return one row per ``line_hash``, with its total ``n_documents`` and its ``keeper``."""
        return self._merge(self.runs)

    def _compact(self, runs: list[Run]) -> list[Run]:
        level = 0
        while sum(
            run.batches for run in runs if run.level <= level
        ) >= self._fanout ** (level + 1):
            level += 1
        if level == 0:
            return runs
        runs_to_merge = [run for run in runs if run.level <= level]
        merged_run = self._write(
            self._merge(runs_to_merge), level, sum(run.batches for run in runs_to_merge)
        )
        return [*(run for run in runs if run.level > level), merged_run]

    def _merge(self, runs: Sequence[Run]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _RUN_SCHEMA)
        # The always-true filter is a workaround. Spark 4.1 plans a union of bucketed tables bucket by bucket, but
        # executes it table by table when it sits directly on columnar scans, which would leave a line's counts
        # split across rows.
        union_df = reduce(
            DataFrame.union, (self._read(run).where("n_documents > 0") for run in runs)
        )
        aggregations = F.sum("n_documents").alias("n_documents"), F.max("keeper").alias(
            "keeper"
        )
        return union_df.groupBy("line_hash").agg(*aggregations)

    # Spark keeps bucketing metadata only in its catalog, so runs are briefly registered as external tables.
    # Dropping such a table leaves its files, and any DataFrame that reads them, intact.

    def _write(self, df: DataFrame, level: int, batches: int) -> Run:
        run = Run(f"line_run_{uuid4().hex}", level, batches)
        writer = df.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            run.name, "parquet", path=f"{self._folder.url}/{run.name}"
        )
        self._spark.sql(f"DROP TABLE {run.name}")
        return run

    def _read(self, run: Run) -> DataFrame:
        location = f"{self._folder.url}/{run.name}".replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run.name} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        df = self._spark.table(run.name)
        self._spark.sql(f"DROP TABLE {run.name}")
        return df
