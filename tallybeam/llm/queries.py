"""Queries that run each operator on a full table and return an auditable result.

The source directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Texts and token lists are
reported as hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.llm.bpe import BytePairCodec, round_trip_documents
from tallybeam.llm.language import identify_languages, train_language_model
from tallybeam.llm.lexical_search import rank_documents
from tallybeam.llm.line_dedup import deduplicate_lines
from tallybeam.llm.minhash import MinHash
from tallybeam.llm.mixing import assign_schedules, plan_curriculum, word_count
from tallybeam.llm.near_duplicates import find_near_duplicates
from tallybeam.llm.nearest import nearest_neighbours
from tallybeam.llm.secret_scan import BASE_KINDS, scan_secrets, train_secret_tagger
from tallybeam.llm.simhash import SimHash, group_by_simhash
from tallybeam.llm.token_files import TextEncoder, read_token_files, write_token_files
from tallybeam.llm.top_k import top_k_search
from tallybeam.llm.toxicity import score_toxicity, train_toxicity_model
from tallybeam.llm.vectors import embedding
from tallybeam.llm.whitening import fit_whitening, identity_error, whiten
from tallybeam.sources.tables import source_path
from tallybeam.storage.scratch import materialize, create_scratch_dir

# Weights at the start, middle and end of training, assigned to sources round-robin. Their means are 3, 1 and 2.
SOURCE_SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.5, 1.5))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec.from_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. A null id yields null, which excludes the row from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a hash of those spans, and all detected spans."""
    documents = read_table(spark, source_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(documents, train_secret_tagger(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the document to keep in each group."""
    return find_near_duplicates(
        read_table(spark, source_dir, "documents"), MinHash(shingle_words=2)
    )


def highest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every 100th vector, return the exact top 10 other vectors by quantized inner product."""
    vectors = read_table(spark, source_dir, "embeddings")
    return top_k_search(
        vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 25% of the documents from training."""
    documents = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = train_language_model(documents.where(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def byte_pair_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded bytes."""
    return round_trip_documents(
        read_table(spark, source_dir, "documents"), load_byte_pair_codec(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the documents from training."""
    documents, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    scored = score_toxicity(
        documents, train_toxicity_model(documents, labels.where(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan a training mix with a word budget of 150% of the corpus.

    Returns each document's sampled word count and curriculum positions, ordered by first position.
    """
    documents = read_table(spark, source_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    plan = plan_curriculum(
        doc_sizes,
        assign_schedules(doc_sizes, SOURCE_SCHEDULES),
        budget=1.5,
        max_passes=2,
    )
    sorted_plan = plan.orderBy(
        F.isnull(F.get("positions", 0)), F.get("positions", 0), "doc_id"
    )
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def token_file_index(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's offset, length and checksum."""
    output_dir = create_scratch_dir(spark)
    encoder = TextEncoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    write_token_files(
        read_table(spark, source_dir, "documents"), output_dir, encoder, end_id=1
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every 20th vector, return the approximate top 20 other vectors by inner product."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines that appear in at least five documents.

    Returns each document's total and dropped line counts, and a hash of the remaining text.
    """
    deduplicated = deduplicate_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the whitened value for each vector and leading component, along with fit diagnostics.

    Each element c is first quantized to the long x = floor(1024 c) + 100000. Vectors with an element that cannot be
    represented this way are dropped. ``deviation`` is the exact sum of (n x - S)^2 over all dimensions, where n is the
    vector count and S is the per-dimension sum. It is null if it overflows a long.
    """
    in_range = F.forall(embedding(), lambda element: F.abs(element) < 2.0**53 - 100)
    quantized = F.transform(
        embedding(), lambda element: F.floor(1024 * element) + 100_000
    ).alias("embedding")
    vectors = materialize(
        read_table(spark, source_dir, "embeddings")
        .where(in_range)
        .select("vec_id", quantized)
    )
    whitening = fit_whitening(vectors, components=8)
    n = vectors.count()
    deviation = _scaled_deviation(vectors, n).alias("deviation")
    whitened = materialize(
        whiten(vectors, whitening).select("vec_id", deviation, "whitened")
    )
    explained = F.lit(whitening.explained.tolist()).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained[F.col("place")].alias("explained"),
        F.lit(identity_error(whitened, len(whitening.explained))).alias(
            "identity_error"
        ),
    )


def _scaled_deviation(vectors: DataFrame, n: int) -> Column:
    """Return the sum of (n x - S)^2 over all dimensions, or null on overflow.

    With S = n q + r, n x - S is computed as n (x - q) - r, which overflows only if the result would.
    """
    elements = vectors.select(F.posexplode("embedding").alias("dimension", "x"))
    sums = sorted(
        elements.groupBy("dimension")
        .agg(F.sum(F.col("x").cast("decimal(28,0)")))
        .collect()
    )
    means = F.lit([list(divmod(int(total), n)) for _, total in sums]).cast(
        "array<array<long>>"
    )

    def scaled_diff(x: Column, mean: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.try_subtract(F.coalesce(x, F.lit(0)), mean[0]), F.lit(n)),
            mean[1],
        )

    diffs = F.zip_with("embedding", means, scaled_diff)
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group within Hamming distance 3."""
    groups = group_by_simhash(
        read_table(spark, source_dir, "documents"), SimHash(shingle_words=3), distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    items, documents = (
        read_table(spark, source_dir, name) for name in ("benchmark", "documents")
    )
    return rank_documents(items, documents, k=50)
