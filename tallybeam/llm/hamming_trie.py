"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Nodes are traversed in pairs. The Hamming distance between their prefixes accumulates with depth, and a pair is
pruned along with its subtrees as soon as that distance exceeds the error budget.

Allowing all k errors up front prunes nothing near the root. The bits are therefore split into k + 1 blocks, and the
budget grows by one error per block: none in the first, one by the end of the second, and so on. By the cycle lemma,
any k errors satisfy that schedule for some starting block, so searching k + 1 tries of rotated fingerprints misses
no matches.

Spark traverses the top levels with joins until each node pair fits in a task, which splits large clusters of
near-duplicates as far as needed. Tasks traverse the remaining levels and emit a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.llm.workers import prepare_workers
from tallybeam.operators.joins import skew_join
from tallybeam.storage.scratch import materialize

BITS = 64

_ALL_BITS = np.uint64(2**BITS - 1)
_LEVELS_PER_JOIN = 4
_PAIRS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class ErrorBudget:
    """Per-depth limit on the number of bits in which a pair may differ, up to ``errors`` in total."""

    errors: int

    def __post_init__(self) -> None:
        if not 0 <= self.errors < BITS:
            raise ValueError(
                f"the distance must be from 0 to {BITS - 1}, not {self.errors}"
            )

    @property
    def block_ends(self) -> list[int]:
        return [
            BITS * (block + 1) // (self.errors + 1) for block in range(self.errors + 1)
        ]

    def allows(self, diff_bits: np.ndarray) -> np.ndarray:
        error_counts = (
            np.bitwise_count(diff_bits >> (BITS - end)) for end in self.block_ends
        )
        return np.logical_and.reduce(
            [count <= allowed for allowed, count in enumerate(error_counts)]
        )

    def condition(self, diff_bits: Column) -> Column:
        error_counts = (F.bit_count(_prefix(diff_bits, end)) for end in self.block_ends)
        return reduce(
            lambda acc, x: acc & x,
            (count <= allowed for allowed, count in enumerate(error_counts)),
        )


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, task_rows: int = 1 << 16
) -> DataFrame:
    """Return edges (``node``, ``other``) that span each connected component of the fingerprint graph.

    Two fingerprints are adjacent if they differ in at most ``distance`` bits. ``fingerprints`` must be materialized
    and have one column of distinct longs. Each node pair sent to a task covers at most ``task_rows`` fingerprints,
    and small pairs are bundled up to about that size. The components do not depend on ``task_rows``.
    """
    budget = ErrorBudget(distance)
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    rotations = F.explode(F.lit([0, *budget.block_ends[:-1]])).alias("turn")
    rotated = F.expr(
        f"shiftleft(value, turn) | shiftrightunsigned(value, {BITS} - turn)"
    ).alias("value")
    rotated_df = (
        fingerprints.toDF("value").select(rotations, "value").select("turn", rotated)
    )

    level_dfs, sizes = zip(*_traverse_top_levels(rotated_df, budget, max(task_rows, 2)))
    num_bundles = ceil(
        max(sum(sizes) / task_rows, spark.sparkContext.defaultParallelism)
        / len(budget.block_ends)
    )
    bundled_df = reduce(DataFrame.union, level_dfs).withColumn(
        "bundle", F.pmod(F.xxhash64("left", "right"), F.lit(num_bundles))
    )

    def traverse_bundle(table: pa.Table) -> pa.Table:
        return _traverse_bundle(table, budget)

    return (
        bundled_df.groupBy("turn", "bundle")
        .applyInArrow(traverse_bundle, "node long, other long")
        .distinct()
    )


def _traverse_top_levels(
    rotated_df: DataFrame, budget: ErrorBudget, task_rows: int
) -> Iterator[tuple[DataFrame, int]]:
    """For each level, yield the fingerprints under the node pairs that fit in a task, and their row count."""
    depth = budget.block_ends[0]
    is_small = F.col("size") <= task_rows
    pairs_df = _count_by_prefix(rotated_df, depth).select(
        "turn", F.col("node").alias("left"), F.col("node").alias("right"), "size"
    )
    while True:
        pairs_df = materialize(pairs_df.where(F.col("size") > 1))
        num_rows, num_oversized = pairs_df.agg(
            F.sum(F.when(is_small, F.col("size"))), F.count_if(~is_small)
        ).first()
        pair_nodes_df = pairs_df.withColumn(
            "node", F.explode(F.array_distinct(F.array("left", "right")))
        )
        keyed_df = rotated_df.withColumn("node", _prefix(F.col("value"), depth))
        level_df = skew_join(
            keyed_df,
            pair_nodes_df.where(is_small).hint("shuffle_hash"),
            ["turn", "node"],
            "inner",
        )
        yield level_df.select(
            "turn", F.lit(depth).alias("depth"), "left", "right", "value"
        ), num_rows or 0
        if not num_oversized:
            return
        frontier_df = pair_nodes_df.where(~is_small).select("turn", "node").distinct()
        rotated_df = materialize(
            skew_join(keyed_df, frontier_df, ["turn", "node"], "left_semi").drop("node")
        )
        parent_depth = depth
        depth = min(depth + _LEVELS_PER_JOIN, BITS)
        pairs_df = _expand_child_pairs(
            pairs_df.where(~is_small),
            _count_by_prefix(rotated_df, depth),
            parent_depth,
            budget,
        )


def _count_by_prefix(df: DataFrame, depth: int) -> DataFrame:
    return df.groupBy("turn", _prefix(F.col("value"), depth).alias("node")).agg(
        F.count("*").alias("size")
    )


def _expand_child_pairs(
    pairs_df: DataFrame, children_df: DataFrame, parent_depth: int, budget: ErrorBudget
) -> DataFrame:
    """Return the distinct child node pairs that are within the error budget."""
    children_df = children_df.select(
        "turn", _prefix(F.col("node"), parent_depth), "node", "size"
    )
    for side in ("left", "right"):
        pairs_df = pairs_df.join(
            children_df.toDF("turn", side, f"{side}_child", f"{side}_size"),
            ["turn", side],
        )
    left = F.col("left_child")
    right = F.col("right_child")
    size = F.col("left_size") + F.when(left != right, F.col("right_size")).otherwise(0)
    candidates_df = pairs_df.where(
        (left <= right) & budget.condition(left.bitwiseXOR(right))
    )
    return candidates_df.select(
        "turn", left.alias("left"), right.alias("right"), size.alias("size")
    )


def _prefix(value: Column, depth: int) -> Column:
    """Return the node id at ``depth``: the leading ``depth`` bits of ``value``, followed by zeros."""
    return value.bitwiseAND(F.lit(-1 << (BITS - depth)).cast("long"))


def _traverse_bundle(table: pa.Table, budget: ErrorBudget) -> pa.Table:
    values = np.unique(table["value"].to_numpy().view(np.uint64))
    pairs = table.group_by(["depth", "left", "right"], use_threads=False).aggregate([])
    suffix_masks = _ALL_BITS >> pairs["depth"].to_numpy().astype(np.uint64)
    prefixes = np.stack(
        [pairs[side].to_numpy().view(np.uint64) for side in ("left", "right")]
    )
    starts = np.searchsorted(values, prefixes)
    ends = np.searchsorted(values, prefixes | suffix_masks, "right") - 1
    roots = join_nodes(values, starts, ends, budget)

    rotation = table["turn"][0].as_py()
    fingerprints = ((values >> rotation) | (values << (-rotation % BITS))).view(
        np.int64
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"node": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
    )


def join_nodes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: ErrorBudget
) -> np.ndarray:
    """Join the given node pairs and return, for each value, the smallest index in its connected component.

    ``values`` must be sorted and distinct, so it forms an implicit trie: a node is an index range, and its prefix
    is the common prefix of its first and last values. ``starts`` and ``ends`` are inclusive bounds, with one row
    per side and one column per pair. Pairs are processed in batches, depth first to keep the stack small.
    """
    union_find = _UnionFind(len(values))
    stack = [np.stack([starts, ends])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[-1] > _PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=-1)
            continue
        lowest, highest = values[pairs]
        suffix_masks = _mask_from_highest_bit(lowest ^ highest)
        unresolved_bits = suffix_masks[0] | suffix_masks[1]
        is_candidate = budget.allows(
            (lowest[0] ^ lowest[1]) & ~unresolved_bits
        ) & ~union_find.connects(*pairs)
        union_find.link(*pairs[0][:, is_candidate & (unresolved_bits == 0)])

        needs_split = is_candidate & (unresolved_bits != 0)
        if needs_split.any():
            shallower_first = np.where(
                suffix_masks[0] >= suffix_masks[1], pairs, pairs[:, ::-1]
            )
            stack.append(
                _split_first_node(
                    values,
                    shallower_first[..., needs_split],
                    unresolved_bits[needs_split],
                )
            )
    return union_find.roots


def _split_first_node(
    values: np.ndarray, pairs: np.ndarray, suffix_masks: np.ndarray
) -> np.ndarray:
    """Pair each child of the first node with the second node. A self-pair expands to its three child pairs."""
    (start, other_start), (end, other_end) = pairs
    split = np.searchsorted(values, values[end] & ~(suffix_masks >> 1))
    is_self_pair = start == other_start
    zero_pairs = [
        [start, other_start],
        [split - 1, np.where(is_self_pair, split - 1, other_end)],
    ]
    one_pairs = [[split, np.where(is_self_pair, split, other_start)], [end, other_end]]
    cross_pairs = np.array([[start, split], [split - 1, end]])[..., is_self_pair]
    return np.concatenate([cross_pairs, zero_pairs, one_pairs], axis=-1)


def _mask_from_highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values |= values >> shift
    return values


class _UnionFind:
    """Vectorised union-find in which each component's root is its smallest index."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)
        self._stretches = np.arange(size)

    def connects(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Check whether both nodes are entirely within one component, in which case their subtrees add no edges."""
        is_uniform = (self._stretches[starts] == self._stretches[ends]).all(axis=0)
        return is_uniform & (self.roots[starts[0]] == self.roots[starts[1]])

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (self.roots[left] != self.roots[right]).any():
            left, right = self.roots[left], self.roots[right]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
            self._stretches = np.cumsum(np.diff(self.roots, prepend=0) != 0)
