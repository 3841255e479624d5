"""All passwords and keys in this module are synthetic test data."""

import re
import tracemalloc
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallybeam.llm import crf
from tallybeam.llm.queries import read_table, secret_findings
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.secret_examples import inject_secrets
from tallybeam.llm.secret_features import Tokens
from tallybeam.llm.secret_parts import split_into_chunks
from tallybeam.llm.secret_scan import SecretTagger, scan_secrets, train_secret_tagger
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    random_text,
    documents,
)
from tests.llm.secret_cases import NON_SECRETS, SECRETS


@pytest.fixture(scope="module")
def tagger():
    rng = Random(0)
    return SecretTagger.fit(
        [
            f"{random_text(rng, 9).capitalize()}, {random_text(rng, 6)}."
            for _ in range(999)
        ],
        6000,
    )


def scan_spans(tagger, *texts):
    return [
        [tuple(span.values()) for span in spans]
        for spans in tagger.scan(pa.array(texts)).to_pylist()
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 6, 200)
    transitions = rng.normal(size=(3, 3))
    sequences = Ragged.of_lengths(rng.normal([2, 0, 0], 3, (lengths.sum(), 3)), lengths)
    best_tags = []
    tag_marginals = []
    transition_counts = np.zeros((3, 3))
    for emissions in filter(len, sequences):
        paths = list(product(range(3), repeat=len(emissions)))
        path_edges = [list(pairwise((0, *path, 0))) for path in paths]
        scores = np.array([emissions[range(len(path)), path].sum() for path in paths])
        scores += [sum(transitions[edge] for edge in edges) for edges in path_edges]
        probs = np.exp(scores) / np.exp(scores).sum()
        best_tags += paths[probs.argmax()]
        tag_marginals.append(np.tensordot(probs, np.eye(3)[np.array(paths)], 1))
        for prob, edges in zip(probs, path_edges):
            np.add.at(transition_counts, tuple(zip(*edges)), prob)
    assert crf.viterbi(sequences, transitions).tolist() == best_tags
    for actual, expected in zip(
        crf.compute_marginals(sequences, transitions),
        (np.concatenate(tag_marginals), transition_counts),
    ):
        assert actual == pytest.approx(expected)


def test_regex_pattern_boundary_cases(tagger):
    cases = {
        "é😀 PassWord' : 'abcdefgh": [("assign", 3, 24)],
        "secret=abcdefg": [],
        "token=secret: abcdefgh": [],
        "paſſword=abcdefgh toKen=abcdefgh token\t=abcdefgh": [],
        "AKIA" + "Z" * 11: [],
        "xAKIA" + "Z" * 12: [("access", 1, 17)],
        "f" * 31: [],
        "apikey=" + "0f" * 16 + "g": [("assign", 0, 40), ("hex", 7, 39)],
    }
    actual = [
        [span for span in spans if span[0] != "crf"]
        for spans in scan_spans(tagger, *cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_crf_detects_secrets_missed_by_regex_patterns(tagger):
    cases = {
        ("Für später: ", "ghp_Zx81kQm2Lp09aBcD7eFgH3iJ4kLmN5oPqR6s", " bitte."): True,
        (f"{LONG_TEXT} Bearer ", "q7Rw2Lm9Zt4Vb8Nc1Xs6Kd3Jf5Hg0Py", ""): True,
        ('pwd = "', "x9k2m7q4w8z1", '"'): True,
        (
            "write to ann.42@example.org or 10.0.0.12 about order ",
            "4111111111111111",
            "",
        ): False,
        ("the password is ", "unknown", " to us"): False,
    }
    expected = [
        [("crf", len(prefix), len(prefix + value))] * is_secret
        for (prefix, value, _), is_secret in cases.items()
    ]
    assert scan_spans(tagger, *map("".join, cases)) == expected


def test_held_out_precision_and_recall(tagger):
    rng = Random(1)
    texts, true_spans = zip(
        *(inject_secrets(random_text(rng, 30), rng) for _ in range(1000))
    )
    detected_spans = [
        [span[1:] for span in spans] for spans in scan_spans(tagger, *texts)
    ]
    crf_spans = [
        [span[1:] for span in spans if span[0] == "crf"]
        for spans in scan_spans(tagger, *texts)
    ]

    def overlap_rate(left, right):
        return np.mean(
            [
                any(a < d and c < b for c, d in right_spans)
                for left_spans, right_spans in zip(left, right)
                for a, b in left_spans
            ]
        )

    assert (
        overlap_rate(true_spans, detected_spans) >= 0.97
        and overlap_rate(crf_spans, true_spans) >= 0.97
    )


def test_detects_handwritten_secrets_with_few_false_positives(tagger):
    for (prefix, secret, _), spans in zip(
        SECRETS, scan_spans(tagger, *map("".join, SECRETS))
    ):
        assert any(
            start <= len(prefix) and len(prefix + secret) <= end
            for _, start, end in spans
        ), secret
    false_positives = [
        line
        for line, spans in zip(NON_SECRETS, scan_spans(tagger, *NON_SECRETS))
        if spans
    ]
    assert len(false_positives) <= 0.1 * len(NON_SECRETS)


def test_crf_spans_exclude_whitespace(tagger):
    key = "q7Rw2Lm9Zt4Vb8Nc1Xs6Kd3Jf5Hg0Py"
    assert scan_spans(tagger, f"Bearer {key} {key[::-1]}") == [
        [("crf", 7, 38), ("crf", 39, 70)]
    ]


def edge_case_texts():
    rng = Random(2)
    fragments = [
        "a",
        "Z9",
        "é",
        "😀",
        "語",
        ",",
        "=",
        " ",
        "\u3000",
        "\n" * 9,
        "token",
        "x" * 70,
        "0f" * 9,
    ]
    with_secrets = [
        "".join(inject_secrets(random_text(rng, 4), rng)[0] for _ in range(4))
        for _ in range(3)
    ]
    mixed = ["".join(rng.choices(fragments, k=40)) for _ in range(3)]
    return [
        *with_secrets,
        *mixed,
        with_secrets[0].replace(" ", ""),
        "a," * 60,
        "é" * 99,
        "key: " + "q7Rw2Lm9Zt4Vb8Nc+" * 20,
    ]


@pytest.mark.parametrize("part_bytes", [3, 16, 90])
def test_chunking_preserves_token_features(part_bytes):
    def to_feature_matrix(features):
        return np.column_stack([hashes[values] for hashes, values in features])

    for text in (pa.array([text]) for text in edge_case_texts()):
        chunk_features = [
            to_feature_matrix(chunk.tokens.features(chunk.surroundings))[chunk.own]
            for chunk in split_into_chunks(text, part_bytes)
        ]
        assert np.array_equal(
            np.concatenate(chunk_features), to_feature_matrix(Tokens(text).features())
        )


@pytest.mark.parametrize("part_bytes", [11, 90])
def test_detects_secrets_across_chunk_boundaries(tagger, part_bytes):
    texts = pa.array([*edge_case_texts(), "", " " * 200])
    expected = tagger.scan(texts).to_pylist()
    assert any(
        span["kind"] == "crf" and span["end"] - span["start"] > part_bytes
        for spans in expected
        for span in spans
    )
    assert tagger.scan(texts, part_bytes).to_pylist() == expected


@pytest.mark.parametrize("unit", ["a,", "wörd and "])
def test_long_text_is_fully_scanned_in_bounded_memory(tagger, unit):
    prefix = unit * ((4 << 20) // len(unit)) + " Bearer "
    key = "q7Rw2Lm9Zt4Vb8Nc1Xs6Kd3Jf5Hg0Py"
    texts = pa.array([prefix + key])
    tracemalloc.start()
    actual = tagger.scan(texts).to_pylist()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        actual == [[{"kind": "crf", "start": len(prefix), "end": len(prefix + key)}]]
        and peak < 64 << 20
    )


def test_finds_no_secrets_in_edge_case_documents(odd_documents):
    result = scan_secrets(
        odd_documents, train_secret_tagger(odd_documents, max_passages=1000)
    )
    assert collect_sorted_tuples(result, "secrets") == [([],)] * len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(result, "secrets")
    empty_df = odd_documents.limit(0)
    assert (
        scan_secrets(
            empty_df, train_secret_tagger(empty_df, max_passages=100)
        ).collect()
        == []
    )


def test_batches_without_tokens_return_no_spans(tagger):
    assert scan_spans(tagger, "", "") == scan_spans(tagger, " ", "\n") == [[], []]


def test_sample_corpus_yields_only_assignment_and_hex_findings(spark, sample_dir):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        assign_matches, hex_matches = (
            list(re.finditer(pattern, text))
            for pattern in (r'(?i)token = "\w{8,}', "[0-9a-f]{32,}")
        )
        spans = sorted(
            [(*m.span(), "assign") for m in assign_matches]
            + [(*m.span(), "hex") for m in hex_matches]
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append(
            (
                doc_id,
                len(assign_matches),
                0,
                len(hex_matches),
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(serialized for *_, serialized in expected)
    assert collect_sorted_tuples(secret_findings(spark, sample_dir)) == expected


def test_findings_match_reference_regexes(spark, tmp_path):
    # These synthetic fragments combine into credentials just above and below each minimum length.
    fragments = [
        "Password",
        "api_key",
        "TOKEN",
        "'",
        '"',
        " ",
        "=",
        ":",
        "é😀",
        "AKIA",
        "Z7Z7",
        "0f" * 8,
        "a",
        "\n",
    ]
    patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    rng, expected = Random(0), []
    texts = [None, *("".join(rng.choices(fragments, k=200)) for _ in range(100))]
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
            )
        )
    assert all(map(any, zip(*expected)))
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_tuples(secret_findings(spark, str(tmp_path)).drop("spans"))
        == expected
    )
