from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tallybeam.llm.queries import read_table, token_file_index, resolve_tokenizer_path
from tallybeam.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents

WORD_TOKENIZER = "word_bpe_49k.json"


def expected_corpus(rows, tokenizer_name, end_id):
    """Yield ``(start, doc_id, ids)`` for each row, encoding its full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield start, doc_id, ids
        start += len(ids)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "width"),
    [(WORD_TOKENIZER, True, 1, 2), ("byte_bpe_50k.json", False, 70_000, 4)],
)
def test_edge_case_documents_produce_memory_mappable_files(
    spark, odd_documents, tmp_path, configure, name, by_word, end_id, width
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_token_files(
        odd_documents,
        str(tmp_path),
        TextEncoder(resolve_tokenizer_path(name), by_word),
        end_id,
    )
    expected = list(expected_corpus(EDGE_CASE_ROWS, name, end_id))
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in actual
    ] == expected

    shards = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "manifest")), "base", "name"
    )
    tokens = [
        np.memmap(tmp_path / f"{shard}.tokens", f"<u{width}", "r")
        for _, shard in shards
    ]
    starts = [
        base + np.memmap(tmp_path / f"{shard}.offsets", "<u8", "r")[:-1]
        for base, shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(tokens).tolist() == [
        token for _, _, ids in expected for token in ids
    ]
    assert np.concatenate(starts).tolist() == [start for start, _, _ in expected]


def test_per_word_encoding_matches_full_text_encoding():
    rng = Random(0)
    fragments = [
        *"'''  \n\vstreAΣİ1².,;=<|é\xa0\u0301\u0338\x1c中😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10_000)
    ]
    expected = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = TextEncoder(resolve_tokenizer_path(WORD_TOKENIZER), by_word=True).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_empty_input_produces_empty_corpus(spark, odd_documents, tmp_path):
    write_token_files(
        odd_documents.limit(0),
        str(tmp_path),
        TextEncoder(resolve_tokenizer_path(WORD_TOKENIZER)),
        1,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_ignores_orphan_files_and_rejects_overwrites_and_truncated_shards(
    spark, tmp_path
):
    df = documents(spark, ["one", "two"])
    encoder = TextEncoder(resolve_tokenizer_path(WORD_TOKENIZER))
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"left by a failed attempt")
    write_token_files(df, str(tmp_path), encoder, 1)
    assert collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    ) == [(0, 0, 2), (1, 2, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(df, str(tmp_path), encoder, 1)
    for file in tmp_path.glob("*.tokens"):
        file.write_bytes(b"")
    with pytest.raises(PythonException, match="sizes that the manifest gives"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_corpus_index_matches_reference(spark, sample_dir):
    rows = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    corpus = expected_corpus(rows, WORD_TOKENIZER, 1)
    assert collect_sorted_tuples(token_file_index(spark, sample_dir)) == [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for start, doc_id, ids in corpus
    ]
