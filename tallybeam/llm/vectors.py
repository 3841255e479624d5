"""Shared helpers for vector operators: input validation, block-partitioned search and top-k ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.llm.workers import prepare_workers


def embedding() -> Column:
    return F.col("embedding").cast("array<double>")


def is_finite(vector: Column | str) -> Column:
    return F.forall(vector, lambda x: F.isnotnull(x) & (F.abs(x) < float("inf")))


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (doubles) for rows with a non-null id and a finite ``embedding``.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors = df.select(F.col("vec_id").cast("long"), embedding().alias("vector"))
    valid_vectors = vectors.where(F.isnotnull("vec_id") & is_finite("vector"))
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def prune_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot reach any top ``k`` because enough identical ones have smaller ids.

    Keeps ``k + 1`` copies, as one may be the query itself. Spark also applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        candidates.withColumn("place", row_number)
        .where(F.col("place") <= k + 1)
        .drop("place")
    )


def top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``; ties go to smaller ids."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class VectorBlock:
    """A block of queries or candidates sorted by ascending id. Shorter vectors are zero-padded."""

    ids: np.ndarray
    vectors: np.ndarray
    rows: pa.Table

    @classmethod
    def of(cls, table: pa.Table, id_column: str, width: int) -> VectorBlock:
        table = table.sort_by(id_column)
        return cls(
            table[id_column].to_numpy(), to_dense_matrix(table["vector"], width), table
        )


BlockSearch = Callable[[VectorBlock, Any], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class BlockPartitioning:
    """Hash-partitions candidates into bounded blocks. A task keeps one block in memory and streams the queries.

    A search therefore shuffles each candidate once, regardless of the number of queries. Blocks are replicated only
    when there are fewer blocks than cores, with each block's queries split across its ``copies``. Neither side is
    broadcast, since both grow with the input.
    """

    candidate_blocks: int
    copies: int
    width: int

    @classmethod
    def of(
        cls, queries: DataFrame, candidates: DataFrame, candidates_per_block: int
    ) -> BlockPartitioning:
        vectors = candidates.select("vector", F.lit(True).alias("offered")).union(
            queries.select("vector", F.lit(False))
        )
        num_candidates, width = vectors.agg(
            F.count_if("offered"), F.max(F.size("vector"))
        ).first()
        num_blocks = max(ceil(num_candidates / candidates_per_block), 1)
        return cls(
            num_blocks,
            ceil(queries.sparkSession.sparkContext.defaultParallelism / num_blocks),
            width or 0,
        )

    @property
    def candidate_block(self) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(self.candidate_blocks)).cast("int")

    def search(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        search: BlockSearch,
        score_type: str,
        also_by: Sequence[str] = (),
        index: Callable[[VectorBlock], Any] = lambda block: block,
    ) -> DataFrame:
        """Run ``search`` on every block and return ``query_id``, ``vec_id``, ``score`` and the ``also_by`` columns.

        ``search`` receives a batch of queries and the block's ``index``, which is built once. It returns candidate
        positions and scores for each query. A query with a ``candidate_block`` is routed only to that block.
        The integer ``also_by`` columns are additional partition keys that subdivide the blocks.
        """
        prepare_workers(queries.sparkSession)
        if "candidate_block" not in queries.columns:
            queries = queries.withColumn(
                "candidate_block", _explode_block_ids(self.candidate_blocks)
            )
        queries = queries.withColumn(
            "copy", F.pmod(F.xxhash64("query_id"), F.lit(self.copies)).cast("int")
        )
        candidates = candidates.withColumns(
            {
                "candidate_block": self.candidate_block,
                "copy": _explode_block_ids(self.copies),
            }
        )

        keys = ["candidate_block", "copy", *also_by]
        combined = candidates.unionByName(queries, allowMissingColumns=True).withColumn(
            "asks", F.isnotnull("query_id")
        )
        schema = ", ".join(
            [
                f"query_id long, vec_id long, score {score_type}",
                *(f"{key} int" for key in also_by),
            ]
        )
        search_blocks = partial(
            _search_blocks, search, index, self.width, keys, also_by
        )
        return (
            combined.repartition(*keys)
            .sortWithinPartitions(*keys, "asks")
            .mapInArrow(search_blocks, schema)
        )


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_blocks(
    search: BlockSearch,
    index: Callable[[VectorBlock], Any],
    width: int,
    keys: Sequence[str],
    also_by: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    indexed_key, block_index = None, None
    for (*block_key, is_query), runs in groupby(
        _runs(batches, [*keys, "asks"]), itemgetter(0)
    ):
        tables = map(itemgetter(1), runs)
        if not is_query:
            indexed_key = block_key
            block_index = index(
                VectorBlock.of(pa.concat_tables(tables), "vec_id", width)
            )
        elif block_key == indexed_key:
            for queries in (
                VectorBlock.of(table, "query_id", width) for table in tables
            ):
                positions, scores = zip(*search(queries, block_index))
                query_idx = np.repeat(
                    np.arange(len(positions)), [len(matches) for matches in positions]
                )
                ids = {
                    "query_id": queries.ids[query_idx],
                    "vec_id": block_index.ids[np.concatenate(positions)],
                }
                extra_columns = {
                    key: queries.rows[key].to_numpy()[query_idx] for key in also_by
                }
                yield pa.record_batch(
                    {**ids, "score": np.concatenate(scores), **extra_columns}
                )


def _runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.Table]]:
    """Split each batch into runs of consecutive rows with equal keys, yielding the key values and rows."""
    for batch in batches:
        key_values = np.column_stack([np.asarray(batch[key]) for key in keys])
        for start, end in pairwise(
            [
                0,
                *np.flatnonzero(np.diff(key_values, axis=0).any(axis=1)) + 1,
                len(batch),
            ]
        ):
            yield key_values[start].tolist(), pa.table(batch.slice(start, end - start))
