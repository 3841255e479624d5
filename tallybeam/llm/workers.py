"""Helpers for running NumPy code in Spark tasks on bounded slices of a column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallybeam.storage.files import Folder
from tallybeam.storage.scratch import create_scratch_dir

# Intermediate arrays take roughly 20 times the size of the input slice.
SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CODE_ARCHIVE_NAME = "tallybeam-code.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    if any(name.endswith(_CODE_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark)
    Folder(spark, scratch_dir).add_bytes(_CODE_ARCHIVE_NAME, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir}/{_CODE_ARCHIVE_NAME}")


def iter_slices(column: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list column, each of about ``target_size`` bytes or elements.

    Individual values are never split.
    """
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(column)]
    ):
        yield column.slice(start, end - start)


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes each batch in slices.

    The function is broadcast with any model bound to it, so it is loaded once per worker rather than once per task.
    Its result for a row must not depend on the other rows in the slice.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, iter_slices(batch))

    return F.arrow_udf(apply, return_type)


def sanitised_text() -> Column:
    """Return ``text`` as the array code expects it: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))
