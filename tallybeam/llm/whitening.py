"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

The covariance matrix is never formed. The vectors are materialized once in dense blocks, and each matrix product
for the Jacobi-Davidson solver takes one pass over them: a task centres its blocks X and accumulates X'(X B), and
Spark sums the partial results by dimension. The driver holds only a few blocks of directions, regardless of row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybeam.llm.jacobi_davidson import compute_leading_eigenpairs
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.vectors import to_dense_matrix, embedding, is_finite
from tallybeam.llm.workers import prepare_workers, sliced_udf
from tallybeam.storage.scratch import materialize

_VALUES_PER_BLOCK = 1 << 11


@dataclass(frozen=True)
class Centring:
    """Subtracts the mean, ``low + above_low``, in two steps to avoid precision loss from a large common offset.

    The result is divided by ``unit``, a power of two that keeps squared values from overflowing.
    """

    low: np.ndarray
    above_low: np.ndarray
    unit: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.low
        centred -= self.above_low
        centred /= self.unit
        return centred


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    ``components`` has one unit-norm column per component. ``variances`` and ``trace`` are measured after ``centring``.
    """

    centring: Centring
    components: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def eigenvalues(self) -> np.ndarray:
        return self.variances * self.centring.unit * self.centring.unit

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.trace

    def transform(self, vectors: pa.Array) -> pa.Array:
        width, num_components = self.components.shape
        whitened = (
            self.centring(to_dense_matrix(vectors, width))
            @ self.components
            / np.sqrt(self.variances)
        )
        return Ragged.of_lengths(
            whitened.ravel(), np.full(len(vectors), num_components)
        ).to_lists()


def fit_whitening(df: DataFrame, components: int = 8, seed: int = 0) -> Whitening:
    """Fit a whitening transform from the leading eigenvectors of the ``embedding`` population covariance.

    Eigenvectors are computed to double precision. Null vectors and those with a null or non-finite entry are
    excluded. Duplicate rows each count, and missing dimensions are zero-padded. Zero-variance directions cannot be
    whitened, so fewer components are returned if the vectors span fewer dimensions, and none for an empty table or
    a single vector. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Each component's
    largest-magnitude entry is positive.
    """
    prepare_workers(df.sparkSession)
    vectors = df.select(embedding().alias("vector")).where(is_finite("vector"))
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not width:
        return Whitening(
            Centring(np.zeros(0), np.zeros(0), 1.0), np.zeros((0, 0)), np.zeros(0), 0.0
        )

    blocks = materialize(
        vectors.mapInArrow(partial(_pack_blocks, width), "kind string, content binary")
    )
    centring = _fit_centring(blocks, width, count)
    sum_squares = (
        blocks.mapInArrow(partial(_sum_centred_squares, centring), "squares double")
        .agg(F.sum("squares"))
        .first()[0]
    )

    def multiply_by_covariance(directions: np.ndarray) -> np.ndarray:
        partial_sums = blocks.mapInArrow(
            partial(_sum_centred_products, centring, directions),
            "cell long, value double",
        )
        cells = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        return cells["value"].to_numpy().reshape(directions.shape) / count

    variances, directions = compute_leading_eigenpairs(
        multiply_by_covariance, width, components, seed
    )
    signs = np.sign(
        directions[abs(directions).argmax(axis=0), np.arange(len(variances))]
    )
    return Whitening(centring, directions * signs, variances, sum_squares / count)


def whiten(df: DataFrame, whitening: Whitening) -> DataFrame:
    """Add a ``whitened`` array column, with one value per component, to rows with a valid ``embedding``.

    Rows that ``fit_whitening`` excludes are dropped. Dimensions not seen during fitting are ignored.
    """
    whiten_udf = sliced_udf(df.sparkSession, whitening.transform, "array<double>")
    truncated_embedding = F.slice(embedding(), 1, len(whitening.components))
    return df.where(is_finite(embedding())).withColumn(
        "whitened", whiten_udf(truncated_embedding)
    )


def identity_error(whitened: DataFrame, components: int) -> float:
    """Return the max absolute difference between the covariance of ``whitened``, over all rows, and the identity."""
    vector = F.col("whitened")
    index_pairs = combinations_with_replacement(range(components), 2)
    errors = [
        F.abs(F.covar_pop(vector[i], vector[j]) - int(i == j)) for i, j in index_pairs
    ]
    return max(error or 0.0 for error in whitened.agg(F.lit(0.0), *errors).first())


def _pack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize blocks as raw bytes, which transfer to Python far faster than lists. Use float32 when lossless."""
    rows_per_block = max(_VALUES_PER_BLOCK // width, 1)
    for batch in batches:
        vectors = to_dense_matrix(batch["vector"], width)
        with np.errstate(over="ignore"):
            downcast = vectors.astype(np.float32)
        vectors = downcast if np.array_equal(downcast, vectors) else vectors
        payloads = [
            vectors[start : start + rows_per_block].tobytes()
            for start in range(0, len(vectors), rows_per_block)
        ]
        yield pa.record_batch(
            {"kind": [vectors.dtype.str] * len(payloads), "content": payloads}
        )


def _unpack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        blocks = map(
            np.frombuffer, batch["content"].to_pylist(), batch["kind"].to_pylist()
        )
        yield np.concatenate(list(blocks), dtype=float).reshape(-1, width)


def _fit_centring(blocks: DataFrame, width: int, count: int) -> Centring:
    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors in _unpack_blocks(width, batches):
            stats = {
                "low": vectors.min(axis=0),
                "high": vectors.max(axis=0),
                "total": vectors.sum(axis=0),
            }
            yield pa.record_batch({"dimension": np.arange(width), **stats})

    batch_stats = blocks.mapInArrow(
        compute_batch_stats, "dimension long, low double, high double, total double"
    )
    stats = (
        batch_stats.groupBy("dimension")
        .agg(F.min("low"), F.max("high"), F.sum("total"))
        .toArrow()
    )
    low, high, total = (
        column.to_numpy() for column in stats.sort_by("dimension").columns[1:]
    )
    _, exponent = np.frexp((high - low).max())
    return Centring(
        low,
        np.clip((total - count * low) / count, 0, high - low),
        float(np.ldexp(0.5, exponent)),
    )


def _sum_centred_squares(
    centring: Centring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.square(centring(vectors)).sum()
        for vectors in _unpack_blocks(len(centring.low), batches)
    )
    yield pa.record_batch({"squares": [float(total)]})


def _sum_centred_products(
    centring: Centring, directions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(directions.shape)
    for centred in map(centring, _unpack_blocks(len(directions), batches)):
        total += centred.T @ (centred @ directions)
    yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})
