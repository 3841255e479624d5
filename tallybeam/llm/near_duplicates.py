"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a MinHash sketch for each text. Texts with identical shingle sets collapse to one node, their minimum id.
2. Assign nodes that match in a band of the sketch to the same LSH bucket. Each is paired only with the bucket's
   minimum node (its centre), so a bucket of n nodes yields a star graph of n - 1 candidate pairs.
3. Verify the candidates against their full sets, and merge the resulting edges into connected components.
4. A star misses an edge between two nodes that are both dissimilar to the centre. For buckets where that is still
   possible, run an exact prefix filter on their nodes and verify its candidates in the same way.

Buckets are only aggregated and joined, never collected, so Spark can partially aggregate or split a skewed bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybeam.llm.minhash import MinHash
from tallybeam.llm.prefix_filter import find_cross_component_pairs
from tallybeam.llm.workers import sliced_udf, sanitised_text
from tallybeam.operators.graphs import connected_components
from tallybeam.operators.joins import skew_join, semi_join
from tallybeam.storage.scratch import materialize


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row, where ``kept`` flags the
    minimum id in each component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length yields one
    shingle. Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent / 100``.

    A text that is null or has no words has no shingles and no edges. Rows that share an id are treated as one
    document, with the edges of all their texts. A row with a null id has no edges and no component, and is kept.
    """
    sketch_udf = sliced_udf(
        documents.sparkSession,
        minhash.sketch,
        "struct<size long, digest binary, buckets array<long>>",
    )
    sketches = materialize(
        documents.select("doc_id", sketch_udf(sanitised_text()).alias("it")).select(
            "doc_id", "it.*"
        )
    )
    valid_sketches = sketches.where(F.isnotnull("doc_id") & (F.col("size") > 0))
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.max("doc_id").alias("last")
    )
    exact_dupes = skew_join(
        valid_sketches,
        digest_groups.where(F.col("other") < F.col("last")),
        "digest",
        "inner",
    )
    exact_dupes = materialize(
        exact_dupes.where(F.col("doc_id") != F.col("other")).select(
            "doc_id", "digest", "other"
        )
    )

    members = _get_bucket_members(
        valid_sketches.join(
            exact_dupes.hint("shuffle_hash"), ["doc_id", "digest"], "left_anti"
        )
    )
    shingle_sets = _build_shingle_sets(documents, members, minhash)
    leaves = members.where(F.col("node") != F.col("centre"))
    candidate_pairs = leaves.select("node", F.col("centre").alias("other")).distinct()
    lsh_components = materialize(
        connected_components(
            _verify_candidate_pairs(candidate_pairs, shingle_sets, percent)
        )
    )

    unresolved = materialize(
        shingle_sets.join(
            _find_unresolved_nodes(leaves, lsh_components).hint("shuffle_hash"), "node"
        )
    )
    missed_edges = _verify_candidate_pairs(
        find_cross_component_pairs(unresolved, percent), unresolved, percent
    )

    components = connected_components(
        lsh_components.union(missed_edges).union(exact_dupes.select("doc_id", "other"))
    )
    component_id = F.coalesce("component", "doc_id")
    return skew_join(
        sketches, components.withColumnRenamed("node", "doc_id"), "doc_id"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), percent: int = 80
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` flags as kept, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts last. Rows with a null id are
    deduplicated by text.
    """
    duplicates = (
        find_near_duplicates(documents, minhash, percent)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    duplicates = duplicates.select(
        F.struct("doc_id", F.lit(None).cast("string").alias("unnamed")).alias("key")
    )
    dedup_key = F.struct(
        "doc_id", F.when(F.isnull("doc_id"), F.sha2("text", 256)).alias("unnamed")
    )
    keyed = documents.select(F.struct("*").alias("row"), dedup_key.alias("key"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("row.text"))
    )
    retained = keyed.join(duplicates.hint("shuffle_hash"), "key", "left_anti")
    return (
        retained.withColumn("place", row_number)
        .where(F.col("place") == 1)
        .select("row.*")
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` (the minimum node) for buckets with more than one node."""
    entries = sketches.select(
        F.explode("buckets").alias("bucket"), F.col("doc_id").alias("node")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    shared_buckets = buckets.where(F.col("centre") < F.col("last")).drop("last")
    return materialize(
        skew_join(entries, shared_buckets.hint("shuffle_hash"), "bucket", "inner")
    )


def _build_shingle_sets(
    documents: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Materialize ``shingles`` per ``node``. Limited to ``members`` because sets are larger than their texts."""
    shingle_udf = sliced_udf(
        documents.sparkSession, minhash.shingle_lists, "array<long>"
    )
    texts = documents.select(F.col("doc_id").alias("node"), "text")
    member_texts = texts.join(
        members.select("node").distinct().hint("shuffle_hash"), "node"
    )
    return materialize(
        member_texts.select(
            "node", shingle_udf(sanitised_text()).alias("shingles")
        ).distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full shingle sets meet the Jaccard threshold."""
    sets = sets.select("node", "shingles").hint("merge")
    joined = skew_join(
        skew_join(pairs, sets, "node", "inner"),
        sets.toDF("other", "other_shingles"),
        "other",
        "inner",
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.where((100 + percent) * overlap >= percent * total_size).select(
        "node", "other"
    )


def _find_unresolved_nodes(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for buckets whose ``leaves`` (non-centre nodes) span multiple components."""
    labelled = skew_join(leaves, components, "node")
    labelled = materialize(
        labelled.select(
            "bucket", "node", F.coalesce("component", "node").alias("component")
        )
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    return (
        semi_join(labelled, bucket_flags.where("is_mixed"), "bucket")
        .select("node", "component")
        .distinct()
    )
