"""Size shuffle partitions by row count.

Adaptive query execution (AQE) sizes partitions by compressed bytes and never exceeds the initial partition count.
Wide, repetitive rows compress very well, so a partition that looks small to AQE can take gigabytes to sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

_ROWS_PER_TASK = 200_000


def fits_one_task(row_count: int) -> bool:
    return row_count <= _ROWS_PER_TASK


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated ``row_count``.

    A subsequent window or join on those keys needs no additional shuffle. The partition count is rounded up to a
    multiple of the cluster's cores. Input that fits in one task is returned unchanged.
    """
    if fits_one_task(row_count):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * ceil(row_count / _ROWS_PER_TASK / cores), *keys)
