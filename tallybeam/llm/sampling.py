"""Bounded, deterministic sampling for classifier training. Inference never samples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.llm.workers import sanitised_text
from tallybeam.storage.scratch import materialize

_PASSAGES_PER_DOCUMENT, _FEWEST_DOCUMENTS = 8, 100
# Spark pushes a window group limit below the shuffle for limits of up to this many rows per group.
_EARLY_LIMIT = 1000


def sample_passages(
    examples: DataFrame, max_passages: int, max_length: int
) -> pa.Table:
    """Sample distinct (``label``, ``text``) passages of up to ``max_length`` code points, split on whitespace.

    ``max_passages`` is divided equally among the labels, with at least one each. For each label, one distinct text is
    sampled per eight passages, or 100 texts if that is more, and passages may come from anywhere in those texts. Texts
    and passages are both selected by hash, so row order and duplicate texts do not affect the result.
    """
    examples = examples.where(F.isnotnull("label") & F.col("text").rlike(r"\S"))
    examples = examples.select("label", sanitised_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    hashes = materialize(examples.select("label", "draw").distinct())
    quota = max(max_passages // max(hashes.select("label").distinct().count(), 1), 1)

    sampled_hashes = materialize(
        _sample_per_label(
            hashes, max(quota // _PASSAGES_PER_DOCUMENT, _FEWEST_DOCUMENTS)
        )
    )
    sampled_texts = examples.join(
        sampled_hashes, ["label", "draw"], "left_semi"
    ).distinct()
    pattern = rf"(?s)\S.{{0,{max_length - 1}}}(?!\S)|\S{{1,{max_length}}}"
    passages = sampled_texts.select(
        "label",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("text"),
    )
    sample = _sample_per_label(
        passages.distinct().withColumn("draw", F.xxhash64("text")), quota
    )
    return (
        sample.drop("draw")
        .toArrow()
        .sort_by([("place", "ascending"), ("label", "ascending")])
    )


def _sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows per label with the smallest ``draw``, adding their rank as ``place``.

    Each label is first limited within salted buckets, so the task that sorts it receives a bounded number of rows.
    """
    salt = F.pmod("draw", F.lit(2 * max_rows // _EARLY_LIMIT + 1))
    for partition_keys, limit in (
        (["label", salt], min(max_rows, _EARLY_LIMIT)),
        (["label"], max_rows),
    ):
        rank = F.row_number().over(Window.partitionBy(*partition_keys).orderBy("draw"))
        df = df.withColumn("place", rank).where(F.col("place") <= limit)
    return df


def sample_texts(
    documents: DataFrame, ids: DataFrame, max_documents: int, max_bytes: int
) -> pa.Array:
    """Sample up to ``max_documents`` distinct full texts of documents in ``ids``, totalling at most ``max_bytes``."""
    matched_ids = (
        ids.select("doc_id")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    sampled_ids = matched_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .select(sanitised_text().alias("text"))
    )
    texts = materialize(
        texts.distinct().withColumns(
            {"draw": F.xxhash64("text"), "bytes": F.octet_length("text")}
        )
    )

    # Run the single-partition window on sizes only, then read the texts that fit from the materialized copy.
    sizes = (
        texts.drop("text")
        .where(F.col("bytes") <= max_bytes)
        .orderBy("draw")
        .limit(max_documents)
    )
    in_budget = sizes.withColumn(
        "total", F.sum("bytes").over(Window.orderBy("draw"))
    ).where(F.col("total") <= max_bytes)
    sample = (
        texts.join(F.broadcast(in_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks().cast(pa.string())
