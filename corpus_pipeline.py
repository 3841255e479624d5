"""Pipeline that turns raw documents into tokens in training order.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
Its result is materialized as Parquet, so losing an executor only recomputes part of one stage.

All stages select only ``DOCUMENT_COLUMNS``, so extra columns are dropped and cannot cause name collisions. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.llm.bpe import round_trip_documents
from tallybeam.llm.line_dedup import deduplicate_lines
from tallybeam.llm.mixing import (
    assign_schedules,
    plan_curriculum,
    build_training_order,
    word_count,
)
from tallybeam.llm.near_duplicates import drop_near_duplicates
from tallybeam.llm.queries import SOURCE_SCHEDULES, load_byte_pair_codec, read_table
from tallybeam.llm.stored_order import add_storage_row_number
from tallybeam.llm.toxicity import drop_toxic, train_toxicity_model
from tallybeam.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled source documents and drop the rows it flags.

    Null and empty texts are kept. A score of exactly 0.5 counts as toxic. Duplicate rows are kept or dropped together.
    """
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping them only in the last document.

    All rows are kept, even if their text becomes empty. Rows with the same id count as one document and have the
    same lines removed.
    """
    deduplicated_df = deduplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are near-duplicates if their five-word shingle sets have a similarity of at least 0.8. Texts without
    words never match. Among rows with the same id, only the one whose text sorts last is kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times according to its source weight.

    An upsampled document keeps its id. Null is treated as a separate source, and texts without words are dropped.
    Duplicate input rows count as separate documents. Ordering ties are broken by source and id.
    """
    sized_df = docs.select(*DOCUMENT_COLUMNS, word_count().alias("size"))
    return build_training_order(
        plan_curriculum(sized_df, assign_schedules(docs, SOURCE_SCHEDULES))
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode back to its text. Null text is treated as empty.

    ``position`` is the zero-based row number in the training order written by the previous stage. Duplicate rows
    get distinct positions.
    """
    numbered_df = add_storage_row_number(docs.select(*DOCUMENT_COLUMNS), "position")
    return round_trip_documents(numbered_df, load_byte_pair_codec()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
        "position",
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. The caller is responsible for writing the final result."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
