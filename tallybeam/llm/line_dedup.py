"""Deduplicate boilerplate lines, such as licences and menus, across documents. Uses only built-in Spark functions.

Documents are added to ``LineRunStore`` in batches by descending id, so the first batch containing a line also
contains the document that retains it. Lines are shuffled as 128-bit hashes. The full texts are shuffled only once,
to join them with the line numbers to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.llm.line_runs import LineRunStore
from tallybeam.operators.joins import skew_join
from tallybeam.storage.scratch import materialize, create_scratch_dir

_ASCII_WHITESPACE = " \t\n\v\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def deduplicate_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Drop frequently duplicated lines from ``text``, and add ``n_lines`` (before dropping) and ``n_dropped``.

    Texts are split on line feeds. The deduplication key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. If a key has at least ``min_length`` code points and appears in at least ``min_documents``
    documents, its lines are dropped from all but the largest ``doc_id``. Batching does not affect the result.

    Every row is returned. A null or empty text counts as one empty line and is left unchanged. A text whose lines
    are all dropped becomes empty. Rows with the same id count as one document, and null sorts as the smallest id.
    """
    spark = documents.sparkSession
    lines_df = materialize(hash_lines(documents, min_length))
    store = LineRunStore(
        spark, create_scratch_dir(spark), expected_lines=lines_df.count()
    )
    for batch_df in _split_by_id_range_desc(lines_df, batches):
        store.add(batch_df)
    return drop_lines(
        documents, lines_df, store.totals().where(F.col("n_documents") >= min_documents)
    )


def hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Hash every line whose key has at least ``min_length`` code points.

    Returns ``doc_id``, ``text_hash``, ``line_number`` (zero-based) and ``line_hash``.
    """
    texts_df = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _split_lines("text").alias("lines"),
    )
    lines_df = texts_df.select(
        "doc_id", "text_hash", F.posexplode_outer("lines").alias("line_number", "line")
    )
    stripped = F.btrim("line", F.lit(_ASCII_WHITESPACE))
    key = F.translate(stripped, _UPPER_CASE, _UPPER_CASE.lower())
    line_hash = F.substring(F.unhex(F.sha2(key, 256)), 1, 16)
    return (
        lines_df.where(F.length(stripped) >= min_length)
        .withColumn("line_hash", line_hash)
        .drop("line")
    )


def drop_lines(
    documents: DataFrame, lines_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Drop the lines of ``lines_df`` whose hash is in ``duplicates_df``, except from their ``keeper`` document."""
    dropped_df = skew_join(lines_df, duplicates_df, "line_hash", "inner").where(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    # The text hash distinguishes rows that share an id.
    dropped_by_doc_df = dropped_df.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_number").alias("lost")
    )
    df = documents.drop("n_lines", "n_dropped")
    df = df.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    df = skew_join(
        df,
        dropped_by_doc_df.hint("shuffle_hash"),
        ["doc_id", "text_hash"],
        nulls_match=True,
    )
    df = df.withColumn("lines", _split_lines("row.text"))

    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    text = F.when(F.isnull("lost"), F.col("row.text")).otherwise(deduplicated_text)
    return df.withColumn("row", F.col("row").withField("text", text)).select(
        "row.*",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _split_lines(text_col: str) -> Column:
    return F.split(F.coalesce(text_col, F.lit("")), "\n")


def _split_by_id_range_desc(lines_df: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield batches of roughly equal line count by descending ``doc_id`` range. Null ids go in the last batch."""
    quantiles = [index / batches for index in range(batches)]
    (bounds,) = lines_df.agg(F.percentile_approx("doc_id", quantiles)).first()
    for bound in sorted(set(bounds or ()), reverse=True)[:-1]:
        yield lines_df.where(F.col("doc_id") >= bound)
        lines_df = lines_df.where((F.col("doc_id") < bound) | F.isnull("doc_id"))
    yield lines_df
