"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tallybeam-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory
    that lasts for the lifetime of the Python process.
    """
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallybeam/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    location = new_scratch_path(spark, "scratch")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so that they are computed only once.

    This truncates the lineage. Parquet is used rather than ``checkpoint()`` because it allows downstream
    column pruning, and because Spark plans joins from the actual size instead of an estimate.
    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(location, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(location)
