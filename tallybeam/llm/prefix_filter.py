"""Candidate generation for an exact set similarity join across connected components.

Sets in different components can only overlap on shingles that occur in more than one component (the ``contested``
column). Two upper bounds on the overlap then prune nearly all pairs without comparing their full sets:

- Prefix and positional filter (Xiao et al., 2008): sort shingles globally by ascending frequency. The overlap of
  two sets is at most the number of shingles remaining in either, counting from their first common one. This bounds
  the size of any match whose first common shingle is at a given position. Boilerplate sorts late and so generates
  no candidates, however many documents contain it.
- Bitmap filter (Sandes et al., 2020): XOR a set's cross-component shingles into a parity bitmap with about one bit
  per shingle. Each bit in which two bitmaps differ implies a shingle found in only one of the sets. This separates
  copies of a text that were edited in different places, which the first bound cannot. A four-word bitmap is checked
  first because it is cheaper.

Copies of a long text could match on thousands of shingles. To limit this fan-out, all shingles with the same minimum
node share one join key (``meeting``), and a set emits one entry per key, with its bitmaps. Both bounds are part of
the join condition, so only the pairs that pass are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.llm.workers import prepare_workers
from tallybeam.operators.joins import skew_join, salted_join
from tallybeam.storage.scratch import materialize

_NARROW_WORDS = 4
_PREFIX_ENTRY_SCHEMA = "meeting long, reach long, node long, component long, size long, contested long, parity array<long>"


def find_cross_component_pairs(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate (``node``, ``other``) pairs: a superset of the similar pairs in different components.

    ``shingle_sets`` has distinct rows of ``node``, ``component`` and ``shingles``. Pairs within a component are
    excluded. Other pairs appear once, with the larger set first.
    """
    entries = materialize(_build_prefix_index(shingle_sets, percent))
    smaller = entries.where(F.col("reach") >= F.col("size"))
    smaller = smaller.select(
        "meeting", *(F.col(name).alias(f"other_{name}") for name in entries.columns[1:])
    )

    # The sets for a join key form a few groups, by size and by membership in the key's largest component.
    # Join against these groups first, so a large cluster of duplicates is never compared with itself.
    component_counts = smaller.groupBy("meeting", "other_component").count()
    largest_component = F.max(F.struct("count", "other_component"))[
        "other_component"
    ].alias("largest")
    smaller = skew_join(
        smaller,
        component_counts.groupBy("meeting").agg(largest_component),
        "meeting",
        "inner",
    )
    smaller = materialize(
        smaller.withColumn("of_largest", F.col("other_component") == F.col("largest"))
    )
    group_keys = ["meeting", "other_size", "largest", "of_largest"]
    groups = smaller.groupBy(*group_keys).agg(F.max("other_reach").alias("best_reach"))
    group_matches = skew_join(entries, groups, "meeting", "inner").where(
        ~(F.col("of_largest") & (F.col("component") == F.col("largest")))
        & (F.col("other_size") <= F.least("size", "reach"))
        & (F.col("size") <= F.col("best_reach"))
    )

    def passes_bitmap_filter(distance: Column) -> Column:
        twice_max_overlap = F.col("contested") + F.col("other_contested") - distance
        return (100 + percent) * twice_max_overlap >= 2 * percent * (
            F.col("size") + F.col("other_size")
        )

    bitmap = F.col("parity")
    other_bitmap = F.col("other_parity")
    narrow_distance = sum(
        _hamming_distance(bitmap[word], other_bitmap[word])
        for word in range(_NARROW_WORDS)
    )
    num_words = F.shiftright(
        F.least(F.size(bitmap), F.size(other_bitmap)) + _NARROW_WORDS, 1
    )
    widest_common = (
        F.slice(parity, num_words - _NARROW_WORDS + 1, num_words)
        for parity in (bitmap, other_bitmap)
    )
    wide_distance = F.aggregate(
        F.zip_with(*widest_common, _hamming_distance), F.lit(0), lambda acc, x: acc + x
    )
    pairs = salted_join(
        materialize(group_matches), smaller, group_keys, how="inner"
    ).where(
        (F.col("component") != F.col("other_component"))
        & (
            (F.col("size") > F.col("other_size"))
            | (F.col("node") > F.col("other_node"))
        )
        & (F.col("size") <= F.col("other_reach"))
        & passes_bitmap_filter(narrow_distance)
        & passes_bitmap_filter(wide_distance)
    )
    return pairs.select("node", F.col("other_node").alias("other")).distinct()


def _hamming_distance(one: Column, other: Column) -> Column:
    return F.bit_count(one.bitwiseXOR(other))


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build one entry per set and prefix join key (``meeting``).

    ``reach`` is the maximum size of a similar set that first matches on that key.
    """
    prepare_workers(shingle_sets.sparkSession)
    # A node has multiple sets if rows share its id; ``version`` distinguishes them.
    versioned = shingle_sets.withColumns(
        {"size": F.size("shingles").cast("long"), "version": F.xxhash64("shingles")}
    )
    exploded = versioned.withColumn("shingle", F.explode("shingles")).drop("shingles")
    spans_components = (F.min("component") != F.max("component")).alias("is_contested")
    counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("meeting"), spans_components
    )

    shared_shingles = skew_join(
        exploded, counts.where("is_contested"), "shingle", "inner"
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "meeting"))
    ).alias("contested")
    grouped = shared_shingles.groupBy("node", "version", "component", "size").agg(
        sorted_by_frequency
    )
    eligible = grouped.where(
        100 * F.size("contested").cast("long") >= percent * F.col("size")
    )
    shingle_lists = eligible.select(
        "node", "component", "size", "contested.shingle", "contested.meeting"
    )
    return shingle_lists.mapInArrow(
        partial(_generate_prefix_entries, percent), _PREFIX_ENTRY_SCHEMA
    )


def _generate_prefix_entries(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix_keys = []
        max_match_sizes = []
        counts = []
        bitmaps = []
        for size, shingles, join_keys in zip(
            *(np.asarray(batch[name]) for name in ("size", "shingle", "meeting"))
        ):
            remaining = np.arange(len(shingles), 0, -1)
            distinct_keys, first_idx = np.unique(
                join_keys[100 * remaining >= percent * size], return_index=True
            )
            prefix_keys.append(distinct_keys)
            max_match_sizes.append(
                remaining[first_idx] * (100 + percent) // percent - size
            )
            counts.append(len(shingles))
            bitmaps.append(_build_parity_bitmaps(shingles, copies=len(distinct_keys)))
        row_idx = np.repeat(np.arange(len(batch)), list(map(len, prefix_keys)))
        set_columns = {name: batch[name] for name in ("node", "component", "size")}
        set_columns |= {"contested": pa.array(counts), "parity": pa.array(bitmaps)}
        entry_columns = {
            "meeting": np.concatenate(prefix_keys),
            "reach": np.concatenate(max_match_sizes),
        }
        yield pa.record_batch(
            entry_columns
            | {name: column.take(row_idx) for name, column in set_columns.items()}
        )


def _build_parity_bitmaps(shingles: np.ndarray, copies: int) -> np.ndarray:
    """Build concatenated parity bitmaps of 4, 8, 16 and more words, so that any two sets have a width in common.

    The low six bits of a shingle's hash select the bit, and the next bits select the word. The width is capped for
    sets with many join keys, so that all ``copies`` of the bitmaps together stay about as small as the set.
    """
    bitmaps, num_words = [], _NARROW_WORDS
    while not bitmaps or num_words <= len(shingles) / max(32, copies):
        bitmaps.append(np.zeros(num_words, np.int64))
        np.bitwise_xor.at(
            bitmaps[-1], (shingles >> 6) % num_words, 1 << (shingles & 63)
        )
        num_words *= 2
    return np.concatenate(bitmaps)
