import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallybeam.llm import language as language_module
from tallybeam.llm.language import (
    LanguageModel,
    generate_codewords,
    identify_languages,
    train_language_model,
)
from tallybeam.llm.queries import predicted_languages, read_table
from tallybeam.llm.sampling import sample_passages
from tests.frames import create_df, collect_sorted_tuples
from tests.llm.corpus import assert_extra_columns_preserved, random_text, documents

# Each synthetic language consists of random words drawn from its own alphabet.
ALPHABETS = dict(
    zip(
        "abcdefghi",
        [
            "abcde",
            "defgh",
            "ghijk",
            "klmno",
            "opqrs",
            "stuvw",
            "абвгд",
            "αβγδε",
            "中文字语言",
        ],
    )
)


@pytest.fixture(scope="module")
def model():
    rng, labels = Random(0), list(ALPHABETS) * 200
    texts = pa.array([random_text(rng, 5, ALPHABETS[label]) for label in labels])
    return LanguageModel.fit(texts, np.array(labels, object))


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (30, 14)])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, distance):
    codewords = generate_codewords(languages, np.random.default_rng(0))
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decoding_corrects_flipped_classifier_bits(model):
    texts = pa.array(
        [random_text(Random(1), 20, alphabet) for alphabet in ALPHABETS.values()]
    )
    flipped_weights = model.weights * np.where(
        np.arange(model.code.shape[1]) < 3, -1, 1
    )
    for weights in (model.weights, flipped_weights):
        predictions = LanguageModel(
            model.languages, model.code, weights, model.trust
        ).predict(texts)
        assert predictions.field("language").to_pylist() == list(ALPHABETS)


def test_prediction_uses_full_text_and_flags_unknown_script_as_ambiguous(spark, model):
    rng = Random(2)
    texts = [
        f"{random_text(rng, 2000, 'abcde')} {random_text(rng, 9000, 'АБВГД')}",
        "אבג דהו",
    ]
    (_, language, is_ambiguous), (_, _, unknown_is_ambiguous) = collect_sorted_tuples(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "ambiguous",
    )
    assert (language, is_ambiguous, unknown_is_ambiguous) == ("g", False, True)


def test_repeating_bilingual_text_does_not_increase_confidence(model):
    rng = Random(2)
    bilingual_text = f"{random_text(rng, 50, 'абвгд')} {random_text(rng, 50, 'αβγδε')} "
    single_margin, repeated_margin = (
        model.predict(pa.array([bilingual_text, bilingual_text * 500]))
        .field("lead")
        .to_pylist()
    )
    assert (
        repeated_margin == pytest.approx(single_margin, abs=0.01)
        and single_margin < 0.5
    )


@pytest.mark.parametrize("known", ["only", None])
def test_edge_case_documents_with_one_or_no_training_language(odd_documents, known):
    model = train_language_model(
        odd_documents.withColumn("lang", F.lit(known).cast("string"))
    )
    result_df = identify_languages(odd_documents, model)
    for doc_id, *actual in collect_sorted_tuples(
        result_df, "doc_id", "lang_pred", "score", "ambiguous"
    ):
        assert actual == (
            ["only", 1, False]
            if known and doc_id not in (1, 2, 3)
            else ["und", 0, True]
        )
    assert_extra_columns_preserved(result_df, "score")
    assert identify_languages(odd_documents.limit(0), model).collect() == []


def test_text_without_letters_is_undetermined(model):
    assert model.predict(pa.array(["12 ² 😀 ...", ""])).field(
        "language"
    ).to_pylist() == ["und", "und"]


def test_sample_is_bounded_and_balanced_across_labels(spark):
    rng = Random(3)
    rows = [("common", random_text(rng, 60)) for _ in range(300)] + [
        ("rare", random_text(rng, 900)),
        (None, "unlabelled"),
    ]
    examples_df = create_df(spark, "label string, text string", rows)
    sample = sample_passages(examples_df, 100, 20)
    assert sorted(sample["label"].to_pylist()) == ["common"] * 50 + ["rare"] * 50
    assert max(map(len, sample["text"].to_pylist())) <= 20
    assert sample_passages(examples_df.repartition(3), 100, 20) == sample


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    rng = Random(4)
    rows = [
        (language, random_text(rng, 30, ALPHABETS[language]), 1)
        for language in "ad" * 300
    ]
    rows += [("g", random_text(rng, 30, ALPHABETS["g"]), 12_000) for _ in range(5)]
    distinct_df = create_df(spark, "lang string, text string, copies int", rows)
    model = train_language_model(
        distinct_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    assert identify_languages(distinct_df, model).where("lang <> lang_pred").isEmpty()


def test_ties_resolve_to_first_language(model):
    zero_weight_model = LanguageModel(
        model.languages, model.code, 0 * model.weights, np.ones_like(model.trust)
    )
    assert zero_weight_model.predict(pa.array(["stuvw"])).to_pylist() == [
        {"language": "a", "score": 1 / 9, "lead": 0}
    ]


def test_scores_are_independent_of_chunk_boundaries(model, monkeypatch):
    rng = Random(5)
    texts = pa.array(
        ["".join(rng.choices("deDEгГ中  ,", k=length)) for length in range(60)]
        + ["de" * 40]
    )
    unchunked = model.predict(texts)
    monkeypatch.setattr(language_module, "_PART_LENGTH", 7)
    assert model.predict(texts).field("score").to_pylist() == pytest.approx(
        unchunked.field("score").to_pylist(), abs=1e-5
    )


@pytest.mark.parametrize("piece", ["abcde", "abc e"])
def test_long_text_prediction_uses_bounded_memory(model, piece):
    texts = pa.array([piece * 800_000])
    tracemalloc.start()
    predictions = model.predict(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predictions.field("language").to_pylist() == ["a"] and peak_bytes < 100e6


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    rng = Random(6)
    rows = [
        (doc_id, language, random_text(rng, 9, ALPHABETS[language]))
        for doc_id, language in enumerate("abc" * 60)
    ]
    original_df = create_df(spark, "doc_id long, lang string, text string", rows)
    mislabeled_df = original_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'z', lang)")
    )
    for name, df in (("honest", original_df), ("falsified", mislabeled_df)):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
    expected, actual = (
        collect_sorted_tuples(predicted_languages(spark, str(tmp_path / name)))
        for name in ("honest", "falsified")
    )
    assert expected == actual


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = (
        predicted_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
