from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallybeam.storage.scratch import materialize
from tests.frames import create_df, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(document_rows, label_rows):
        create_df(spark, SCHEMA, document_rows).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        create_df(spark, "doc_id long, toxic int", label_rows).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_tables):
    rng = Random(0)
    boilerplate = "This notice is long enough to count as a shared line."
    texts = {doc_id: random_text(rng, 120) for doc_id in range(100, 400)}
    # "zorgly" is a synthetic toxic word. The last ten documents containing it are unlabeled.
    texts |= {
        doc_id: f"{texts[doc_id]} zorgly {random_text(rng, 9)}"
        for doc_id in range(100, 150)
    }
    texts |= {doc_id: f"{boilerplate}\n{texts[doc_id]}" for doc_id in range(200, 205)}
    texts |= {301: texts[300], 302: f"{texts[300]} more"}
    rows = [
        (
            doc_id,
            text,
            None,
            f"s{doc_id % 3}" if doc_id else None,
            text and len(text) or None,
        )
        for doc_id, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    source_dir = write_tables(
        rows,
        [(doc_id, int(doc_id < 150)) for doc_id in texts if not 140 <= doc_id < 150],
    )

    documents_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(
            stage(
                spark,
                documents_df.withColumns({"size": F.lit("own"), "score": F.lit(1)}),
                source_dir,
            )
        )
        stage_outputs[name] = documents_df.toArrow().to_pylist()
        assert (
            name == "byte_bpe"
            or documents_df.dtypes == create_df(spark, SCHEMA, []).dtypes
        )
    id_counts = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in stage_outputs.items()
    }

    assert Counter(row[0] for row in rows) - id_counts["toxicity"] == Counter(
        range(100, 150)
    )
    assert id_counts["line_dedup"] == id_counts["toxicity"]
    assert [
        row["doc_id"]
        for row in stage_outputs["line_dedup"]
        if boilerplate in (row["text"] or "")
    ] == [204]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in stage_outputs["line_dedup"]
        if row["text"]
    )
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == Counter([4, 301, 302])
    assert (
        id_counts["mixing"].keys() <= id_counts["near_dedup"].keys() - {1, 2, 3}
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["byte_bpe"] == id_counts["mixing"] and all(
        row["round_trips"] for row in stage_outputs["byte_bpe"]
    )
    assert sorted(row["position"] for row in stage_outputs["byte_bpe"]) == list(
        range(len(stage_outputs["mixing"]))
    )


def test_sample_corpus_is_tokenized_in_curriculum_order(spark, sample_dir):
    result_pdf = (
        corpus_pipeline.run(spark, sample_dir)
        .drop("token_ids")
        .toPandas()
        .sort_values("position")
    )
    assert (
        result_pdf.position.tolist() == list(range(len(result_pdf)))
        and result_pdf.round_trips.all()
    )
    assert result_pdf.doc_id.value_counts().max() == 2 and result_pdf.n_tokens.min() > 0
    # Schedules are assigned round-robin: every third source's weight falls during training, and the next one's rises.
    sources = sorted(set(result_pdf.source))
    falling_mean, rising_mean = (
        result_pdf.position[result_pdf.source.isin(sources[offset::3])].mean()
        for offset in (0, 1)
    )
    assert falling_mean < len(result_pdf) / 2 < rising_mean


def test_empty_input_produces_empty_output(spark, write_tables):
    assert collect_sorted_tuples(corpus_pipeline.run(spark, write_tables([], []))) == []
