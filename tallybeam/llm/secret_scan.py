"""Detect passwords, keys and tokens in text.

Three fixed regex patterns produce the base spans. A conditional random field (CRF) then assigns a BIO (begin, inside,
outside) tag to every token to find the secrets that the patterns miss. Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import cycle, islice
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybeam.llm import crf
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.sampling import sample_passages
from tallybeam.llm.secret_examples import inject_secrets
from tallybeam.llm.secret_features import ChunkContext, Tokens
from tallybeam.llm.secret_parts import split_into_chunks
from tallybeam.llm.workers import sliced_udf, sanitised_text


class _Pattern(NamedTuple):
    """A regex whose capture ``group`` holds the secret. Secrets shorter than ``min_length`` characters are ignored."""

    expression: str
    group: int
    min_length: int

    def matches(self, text: str) -> list[re.Match]:
        candidates = re.finditer(self.expression, text, re.ASCII)
        return [
            match for match in candidates if len(match[self.group]) >= self.min_length
        ]


_PATTERNS = {
    "assign": _Pattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": _Pattern(r"AKIA[A-Z0-9]+", 0, 16),
    "hex": _Pattern(r"[0-9a-f]{32,}", 0, 32),
}
BASE_KINDS = tuple(_PATTERNS)
TAGGED_KIND = "crf"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_PASSAGE_LENGTH = 120
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class SecretTagger:
    """A CRF tagger for secrets.

    ``weights`` has one row for each of the ``features`` seen in training, plus a final zero row for unseen features.
    """

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, passages: list[str], num_examples: int, seed: int = 0) -> SecretTagger:
        """Train on the passages, labelling both injected secrets and regex-matched values as secrets."""
        rng = Random(seed)
        examples = [
            inject_secrets(passage, rng)
            for passage in islice(cycle(passages or [""]), num_examples)
        ]
        tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
        starts = tokens.by_text.like(
            tokens.code_points(tokens.starts, tokens.by_text.rows)
        )
        tags = starts.like(np.full(len(starts.values), crf.OUTSIDE))
        for (text, spans), row_starts, row_tags in zip(examples, starts, tags):
            base_spans = [
                match.span(pattern.group)
                for pattern in _PATTERNS.values()
                for match in pattern.matches(text)
            ]
            for span in (*base_spans, *spans):
                first, end = np.searchsorted(row_starts, span)
                row_tags[first:end] = np.where(
                    np.arange(first, end) == first, crf.BEGIN, crf.INSIDE
                )
        hashes = np.column_stack(
            [table[indices] for table, indices in tokens.features()]
        )
        feature_ids, features = pd.factorize(hashes.ravel())
        token_features = tags.like(feature_ids.reshape(hashes.shape))
        return cls(
            pd.Index(features), *crf.fit(token_features, tags.values, len(features) + 1)
        )

    def scan(self, texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> pa.Array:
        """Return each text's secret spans. Texts over ``chunk_bytes`` are tagged in chunks, with identical results."""
        spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for kind, pattern in _PATTERNS.items():
            # Arrow's regex matcher is much faster but returns no offsets, so use it as a prefilter.
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, pattern.expression)
            ):
                spans[row] += [
                    (kind, *match.span())
                    for match in pattern.matches(texts[row].as_py())
                ]
        is_long = pc.greater(pc.binary_length(texts), chunk_bytes)
        for row, start, end in self._tag(pc.if_else(is_long, "", texts)):
            spans[row].append((TAGGED_KIND, start, end))
        for row in np.flatnonzero(is_long):
            spans[row] += [
                (TAGGED_KIND, *span)
                for span in self._tag_in_parts(texts.slice(row, 1), chunk_bytes)
            ]
        return pa.array(map(_sort_and_deduplicate_spans, spans), _SPANS_TYPE)

    def _tag(self, texts: pa.Array) -> list[list[int]]:
        """Return the row index, start offset and end offset of each tagged secret."""
        tokens = Tokens(texts)
        first_tokens, last_tokens = self._secrets(
            tokens.by_text.like(self._emissions(tokens))
        )
        rows = np.searchsorted(tokens.by_text.offsets, first_tokens, side="right") - 1
        bounds = [
            tokens.code_points(offsets, rows)
            for offsets in (tokens.starts[first_tokens], tokens.ends[last_tokens])
        ]
        return np.column_stack([rows, *bounds]).tolist()

    def _tag_in_parts(self, text: pa.Array, chunk_bytes: int) -> list[list[int]]:
        """Tag a text in chunks and return the start and end offsets of each secret.

        Ambiguous tokens at the end of a chunk are carried over and decoded with the next chunk.
        """

        def decode(emissions: np.ndarray, spans: np.ndarray) -> list[list[int]]:
            first_tokens, last_tokens = self._secrets(
                Ragged.of_lengths(emissions, [len(emissions)])
            )
            return np.column_stack(
                [spans[first_tokens, 0], spans[last_tokens, 1]]
            ).tolist()

        secret_spans, emissions, spans = (
            [],
            np.empty((0, crf.NUM_TAGS), np.float32),
            np.empty((0, 2), np.int64),
        )
        for chunk in split_into_chunks(text, chunk_bytes):
            emissions = np.concatenate(
                [
                    emissions,
                    self._emissions(chunk.tokens, chunk.surroundings)[chunk.own],
                ]
            )
            spans = np.concatenate([spans, chunk.spans])
            split_index = np.flatnonzero(
                ~crf.ambiguous_token_mask(emissions, self.transitions)
            ).max(initial=0)
            secret_spans += decode(emissions[:split_index], spans[:split_index])
            emissions, spans = emissions[split_index:], spans[split_index:]
        return secret_spans + decode(emissions, spans)

    def _emissions(
        self, tokens: Tokens, context: ChunkContext | None = None
    ) -> np.ndarray:
        emissions = np.zeros((len(tokens.starts), crf.NUM_TAGS), np.float32)
        for table, indices in tokens.features(context):
            scores = sum(
                self.weights.take(self.features.get_indexer(column), axis=0)
                for column in table.T
            )
            emissions += scores.take(indices, axis=0)
        # A secret cannot span whitespace.
        emissions[tokens.fragments.opens, crf.INSIDE] = -np.inf
        return emissions

    def _secrets(self, emissions: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi decoding and return the first and last token indices of each secret."""
        tags = crf.viterbi(emissions, self.transitions)
        is_secret = tags != crf.OUTSIDE
        is_continuation = (tags == crf.INSIDE) & np.roll(is_secret, 1)
        is_continuation[emissions.firsts] = False
        return np.flatnonzero(is_secret & ~is_continuation), np.flatnonzero(
            is_secret & ~np.roll(is_continuation, -1)
        )


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Stable-sort spans by start offset and drop CRF spans that are contained in a base span."""
    result, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED_KIND or end > max_end:
            result.append((kind, start, end))
        max_end = max(max_end, end)
    return result


def train_secret_tagger(
    documents: DataFrame, max_passages: int = 6000, seed: int = 0
) -> SecretTagger:
    """Train a tagger on up to ``max_passages`` passages sampled from ``text``, each at most 120 code points long.

    If there is no text, the tagger is trained on synthetic examples only.
    """
    sample = sample_passages(
        documents.select("text", F.lit(0).alias("label")), max_passages, _PASSAGE_LENGTH
    )
    return SecretTagger.fit(sample["text"].to_pylist(), max_passages, seed)


def scan_secrets(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every span detected in the full ``text``.

    Offsets are in code points, and ends are exclusive. The base kinds are ``assign`` (a keyword such as "password"
    and its assigned value), ``access`` (a cloud access key id) and ``hex``. Base spans may overlap and are always
    reported. Spans added by the tagger have the kind ``crf``. Spans are sorted by start, then by kind in the order
    listed here. Null or empty text yields no spans, and every row is scanned independently, including duplicates.
    An existing ``secrets`` column is replaced, and empty input returns no rows.

    Long texts are tagged in 256 KB chunks. Apart from a few copies of the text, memory usage grows only with the
    longest word or whitespace run, and with the longest run of tokens that could all be part of a secret.
    """
    scan_udf = sliced_udf(
        documents.sparkSession,
        tagger.scan,
        "array<struct<kind string, start long, end long>>",
    )
    return documents.withColumn("secrets", scan_udf(sanitised_text()))
