"""Partitioning schemes for large and incrementally updated tables. Each scheme bounds the number of partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.storage.tables import Position, Table

# A range spans at least 2^8 ids, and is widened whenever the positive ids would need more than 2^10 ranges.
_NARROWEST_RANGE_BITS, _RANGE_COUNT_BITS = 8, 10
# Sentinel partition for all out-of-range ids. It is never written, because the ranges are widened first.
_OVERFLOW_PARTITION = "beyond"


def month_partition(date_col: str) -> Column:
    """Return the month as a yyyyMM integer, such as 202509."""
    return F.year(date_col) * 100 + F.month(date_col)


def hash_partition(key: Column | str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def merge_id_range_partitions(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame | None], DataFrame],
    position: Position | None = None,
) -> DataFrame:
    """Apply ``merge_fn`` to the partitions affected by ``updates``, overwrite them, and read them back.

    The table is partitioned by ``keys``. The last key is an id and is range-partitioned: ids are assigned sequentially
    and recent ones change most often, so adjacent ids are stored together. The range width scales with the maximum id
    and is stored in the commit stamp. The whole table is rewritten only when that id has doubled. If the table does
    not exist yet, ``merge_fn`` receives None.
    """
    commit = table.commit()
    stored_bits = int(commit and commit.stamp or 0)
    if stored_bits:
        partitioned = _partition_by_id_range(table, keys, stored_bits)
        affected = partitioned.partitions_of(updates)
        if _OVERFLOW_PARTITION not in affected:
            partitioned.replace_partitions(
                merge_fn(partitioned.read(affected)),
                affected,
                position,
                str(stored_bits),
            )
            return partitioned.read(affected)

    id_bits = max(
        (bound or 0).bit_length()
        for bound in updates.agg(F.min(keys[-1]), F.max(keys[-1])).first()
    )
    range_bits = max(stored_bits, _NARROWEST_RANGE_BITS, id_bits - _RANGE_COUNT_BITS)
    partitioned = _partition_by_id_range(table, keys, range_bits)
    partitioned.replace(
        merge_fn(commit and partitioned.read()), position, str(range_bits), gather=True
    )
    return (
        partitioned.read(partitioned.partitions_of(updates))
        if commit
        else partitioned.read()
    )


def _partition_by_id_range(table: Table, keys: Sequence[str], range_bits: int) -> Table:
    *group_cols, id_col = keys
    range_id = F.shiftright(id_col, range_bits)
    max_ranges = 2**_RANGE_COUNT_BITS
    partition = F.when(
        ~range_id.between(-max_ranges, max_ranges - 1), _OVERFLOW_PARTITION
    ).otherwise(F.concat_ws("-", *group_cols, range_id))
    return Table(table.spark, table.location, partition)
