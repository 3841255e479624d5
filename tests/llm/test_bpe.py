from base64 import b64decode
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken

from tallybeam.llm import bpe
from tallybeam.llm.pretokenize import pretokenize
from tallybeam.llm.queries import (
    load_byte_pair_codec,
    byte_pair_round_trip,
    read_table,
    resolve_tokenizer_path,
)
from tallybeam.storage.scratch import materialize
from tests.frames import create_df, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, assert_extra_columns_preserved

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(resolve_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def random_edge_case_texts(count):
    rng = Random(0)
    return [
        "".join(
            rng.choices("'''  \n\tstrevmldS1².é ́\x1c\x85中😀", k=rng.randrange(14))
        )
        for _ in range(count)
    ]


def test_pretokenize_matches_split_regex():
    texts = random_edge_case_texts(20_000)
    pieces = pretokenize(pa.array(texts))
    distinct_pieces = pieces.distinct.to_pylist()
    actual = [[distinct_pieces[index] for index in row] for row in pieces.numbers]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_token_ids_match_tiktoken_with_long_pieces_and_full_cache(library, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 2000)
    rng, codec = Random(1), load_byte_pair_codec()
    random_unicode = "".join(
        map(chr, rng.sample([*range(0xD800), *range(0xE000, 0x32000)], 9000))
    )
    long_pieces = [
        "a" * 5001,
        " " * 300 + "x",
        "=-" * 999,
        "".join(rng.choices("theinr", k=900)),
    ]
    texts = [*random_edge_case_texts(2000), *long_pieces, random_unicode]
    for batch in (texts[:1000], texts[500:], [], [""], texts):
        assert codec.encode(pa.array(batch, pa.string())).field(
            "ids"
        ).to_pylist() == library.encode_ordinary_batch(batch)


def in_two_jobs(documents, codec):
    return bpe.decode_documents(
        materialize(bpe.encode_documents(documents, codec)), codec
    )


@pytest.mark.parametrize("round_trip", [bpe.round_trip_documents, in_two_jobs])
def test_edge_case_documents_round_trip_with_correct_offsets(
    odd_documents, library, round_trip
):
    codec = load_byte_pair_codec()
    result_df = round_trip(odd_documents, codec)
    rows = (
        result_df.select("text", "token_ids", "token_offsets", "decoded")
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        text_bytes, offsets = (row["text"] or "").encode(), row["token_offsets"]
        assert row["decoded"] == text_bytes
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert [
            text_bytes[start:end] for start, end in zip(offsets, [*offsets[1:], None])
        ] == library.decode_tokens_bytes(row["token_ids"])
    assert_extra_columns_preserved(result_df, "token_ids")
    assert round_trip(odd_documents.limit(0), codec).collect() == []


def test_decode_skips_null_and_out_of_range_token_ids(spark):
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([],), ([64, None, -1, 10**6, 65],)]
    )
    assert collect_sorted_tuples(
        bpe.decode_documents(token_ids_df, load_byte_pair_codec()), "decoded"
    ) == [(b"",), (b"",), (b"ab",)]


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_tuples(byte_pair_round_trip(spark, sample_dir)) == expected
