import tracemalloc
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallybeam.llm import gru, toxicity, toxicity_inputs
from tallybeam.llm.queries import read_table, toxicity_scores
from tallybeam.llm.sampling import sample_texts
from tallybeam.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tallybeam.llm.toxicity_inputs import FeatureLogOdds, Words
from tests.frames import create_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    random_text,
    documents,
)

# Synthetic insults that share a stem to mimic inflected forms of one word.
INSULTS = ("zorgly", "zorgish", "zorgs")


def random_toxic_text(rng, num_words, insult):
    words = random_text(rng, num_words).split()
    words.insert(rng.randint(0, num_words), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = Random(0)
    clean = [random_text(rng, rng.randint(1, 200)) for _ in range(400)]
    toxic = [
        random_toxic_text(rng, rng.randint(1, 200), rng.choice(INSULTS))
        for _ in range(100)
    ]
    return ToxicityModel.fit(pa.array(clean), pa.array(toxic))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, array.shape)
        for name, array in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    labels = np.array([0, 1])
    weight_grads, input_grads = gru.compute_gradients(
        weights, inputs, mask, labels, wrong_share=0.1
    )

    def compute_loss():
        return -np.log(
            0.1
            + 0.8
            / (1 + np.exp((1 - 2 * labels) * gru.compute_logits(weights, inputs, mask)))
        ).mean()

    for array, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            base_loss = compute_loss()
            array[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def max_evidence_score(log_odds, word):
    return log_odds.of(Words(pa.array([word]))).max()


def test_stem_log_odds_increase_with_distinct_suffixes_not_repeats():
    toxic = pa.array(["zorgly zorgish zorgs quax quax quax blim"] * 10)
    log_odds, _ = FeatureLogOdds.count([(pa.array(["fine"] * 50), toxic)])
    assert (
        max_evidence_score(log_odds, "zorged")
        > max_evidence_score(log_odds, "quax")
        == max_evidence_score(log_odds, "blim")
        > 0
    )
    assert max_evidence_score(log_odds, "fine") == 0


def test_out_of_fold_log_odds_exclude_own_fold():
    folds = [
        (pa.array(["fine"] * 50), pa.array([insult] * 10))
        for insult in ("zorgly", "quax")
    ]
    overall, (excluding_first, excluding_second) = FeatureLogOdds.count(folds)
    assert [
        max_evidence_score(log_odds, "zorgly") > 0
        for log_odds in (overall, excluding_first, excluding_second)
    ] == [True, False, True]


def test_detects_unseen_word_form_at_any_position(model):
    words = random_text(Random(1), 100).split()
    texts = [
        " ".join([*words[:position], "ZORGLYS!", *words[position:]])
        for position in range(101)
    ]
    assert min(model.score(pa.array(texts)).to_pylist()) > 0.5


def test_drops_long_document_ending_in_one_toxic_word(spark, model):
    text = random_text(Random(2), 100_000)
    assert collect_sorted_tuples(
        drop_toxic(documents(spark, [text, f"{text} zorgly"]), model), "doc_id"
    ) == [(0,)]


def test_learned_embeddings_are_the_only_network_input(model):
    rng = Random(3)
    texts = pa.array([random_text(rng, 20), random_toxic_text(rng, 19, "zorgly")])
    clean_score, toxic_score = model.score(texts).to_pylist()
    assert clean_score < 0.5 < toxic_score
    ablated_model = replace(
        model, embeddings=replace(model.embeddings, table=0 * model.embeddings.table)
    )
    assert len(set(ablated_model.score(texts).to_pylist())) == 1


def test_chunking_preserves_scores(model, monkeypatch):
    rng = Random(4)
    texts = [
        random_toxic_text(rng, num_words, "Zorgly,")
        for num_words in (0, 30, 31, 32, 55, 56, 79, 400)
    ]
    texts = pa.array(
        [*texts, "," * 99, "zorgly" * 30, f"{random_text(rng, 70)} é{'zorgish' * 9}"]
    )
    expected = model.score(texts).to_pylist()
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 20)
    monkeypatch.setattr(toxicity_inputs, "_PART_LENGTH", 20)
    assert model.score(texts).to_pylist() == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("piece", ["abcdefghijklmnop", "abcdefghijklmno "])
def test_long_text_is_scored_in_bounded_memory(model, piece):
    texts = pa.array([piece * 500_000])
    tracemalloc.start()
    model.score(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100e6


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = [
        random_text(Random(num_words), num_words)
        for num_words in (1, 31, 0, 32, 33, 900)
    ]
    unbatched_scores = [model.score(pa.array([text]))[0].as_py() for text in texts]
    assert model.score(pa.array(texts)).to_pylist() == unbatched_scores


def test_edge_case_documents_are_scored_and_blank_texts_score_zero(
    odd_documents, model
):
    result = score_toxicity(odd_documents, model)
    scores = collect_sorted_tuples(result, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score == 0] == [1, 2, 3]
    assert_extra_columns_preserved(result, "score")
    assert score_toxicity(odd_documents.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 1), (4, 0), (5, None), (None, 0), (99, 0)], [(1, 1), (2, 1), (4, 0)]],
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(
    spark, odd_documents, labels
):
    model = train_toxicity_model(
        odd_documents, create_df(spark, "doc_id long, toxic int", labels)
    )
    assert model.score(pa.array(["the same row twice"]))[0].as_py() < 0.5


def test_sampling_respects_document_and_byte_limits(spark):
    df = documents(spark, [f"text {number:05}" for number in range(100)])
    assert len(sample_texts(df, df, max_documents=30, max_bytes=10_000)) == 30
    assert len(sample_texts(df, df, max_documents=30, max_bytes=125)) == 12


def test_held_out_labels_are_excluded_from_training(
    spark, tmp_path, monkeypatch, model
):
    training_texts = []
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda clean, toxic, seed: training_texts.extend([*clean, *toxic]) or model,
    )
    documents(spark, map(str, range(60))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.range(60).selectExpr("id AS doc_id", "id % 2 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    training_ids = collect_sorted_tuples(
        toxicity_scores(spark, str(tmp_path)).where("NOT held_out"), "doc_id"
    )
    assert (
        sorted((int(text.as_py()),) for text in training_texts) == training_ids
        and len(training_ids) < 60
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    labels_df = read_table(spark, large_sample_dir, "labels")
    held_out_pdf = (
        toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    # Six of the 97 held-out documents labelled toxic contain no toxic words.
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9
