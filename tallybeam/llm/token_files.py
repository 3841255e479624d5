"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

A corpus folder contains shards in ascending ``doc_id`` order. All numbers are little-endian.

``<shard>.tokens``   concatenated token ids of the shard's documents: uint16 if the vocabulary fits, otherwise uint32
``<shard>.offsets``  uint64: each document's start offset in that file, in tokens, followed by the final end offset
``<shard>.doc_ids``  int64: the non-null document ids; documents with null ids come first
``manifest/``        Parquet, one row per shard; ``base`` is the total token count of all preceding shards

Each task attempt writes to a unique file name, and only the attempts that Spark commits are listed in the
manifest, which is written last. A lost executor can therefore leave orphaned files, but never a corrupt corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path
from string import punctuation
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybeam.llm.pieces import (
    Pieces,
    TokenCache,
    is_ascii_letter,
    is_ascii_whitespace,
    runs,
)
from tallybeam.llm.ragged import Ragged
from tallybeam.llm.workers import prepare_workers, iter_slices, sanitised_text
from tallybeam.operators.windows import cumulative_frame
from tallybeam.storage.files import Folder

_SHARD_SCHEMA = "shard int, name string, id_bytes int, n_documents long, n_tokens long"
_CACHE_BYTES = 48 << 20
_TEXTS_PER_CALL = 256
_TOKENS_PER_BATCH = 1 << 20


class TextEncoder:
    """Encodes text using a ``tokenizers`` file, without adding special tokens, truncating or padding.

    Set ``by_word`` for a tokenizer that discards whitespace and always splits on it, and between a letter and the
    punctuation that follows. Each distinct word is then tokenized once and cached instead of being tokenized at
    every occurrence, with identical output.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_word:
            return self._encode_each(texts)
        data = Ragged.of_bytes(texts)
        is_trailing_punct = self._is_mark.take(data.values) & np.roll(
            is_ascii_letter(data.values), 1
        )
        return self._cache.encode(
            Pieces.cut(
                data, *runs(data, ~is_ascii_whitespace(data.values), ~is_trailing_punct)
            )
        )

    @cached_property
    def _is_mark(self) -> np.ndarray:
        """Byte lookup table for ASCII punctuation, excluding characters that could be part of a special token."""
        reserved_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return np.isin(
            np.arange(256),
            [ord(char) for char in punctuation if char not in reserved_chars],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache(self._encode_each, _CACHE_BYTES)

    def _encode_each(self, texts: pa.Array) -> Ragged:
        token_ids = []
        lengths = np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            # Items of a pre-tokenized input are encoded independently, with less per-item overhead than batch encoding.
            items = np.asarray(texts.slice(start, _TEXTS_PER_CALL)).tolist()
            encoded = self._tokenizer.encode(
                items, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoded.ids
            lengths[start : start + len(items)] = np.bincount(
                np.array(encoded.word_ids, int), minlength=len(items)
            )
        return Ragged.of_lengths(np.array(token_ids, np.int32), lengths)


def write_token_files(
    documents: DataFrame, folder: str, encoder: TextEncoder, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the corpus to a folder with no existing corpus.

    All rows are written, including duplicates. A null or empty text produces only ``end_id``. Null ids sort first,
    and rows with the same id are ordered by a hash of their text. Executors must be able to access the folder
    through PyArrow: a shared mount, HDFS or an object store.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )
    # Range-partition on the id alone so that equal ids stay together; each partition becomes one shard.
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    write_partition = partial(
        _write_shard,
        Folder(spark, folder).url,
        spark.sparkContext.broadcast(encoder),
        end_id,
    )
    manifest = sorted_texts.mapInArrow(write_partition, _SHARD_SCHEMA)
    shard_offset = F.sum("n_tokens").over(
        cumulative_frame(Window.orderBy("shard"))
    ) - F.col("n_tokens")
    manifest.withColumn("base", shard_offset).write.parquet(
        f"{folder}/manifest", mode="errorifexists"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is binary, little-endian uint32 regardless of the stored width, and includes the end-of-document token.
    """
    prepare_workers(spark)
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    read_partition = partial(_read_shards, Folder(spark, folder).url)
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_file_system(url: str) -> tuple[FileSystem, str]:
    """Return the file system and path for ``url``. Mounted files are memory-mapped; other stores use range reads."""
    if url.startswith("file:"):
        return LocalFileSystem(use_mmap=True), url.removeprefix("file:")
    return FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


def _write_shard(
    url: str,
    shared: Broadcast[TextEncoder],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = shared.value
    shard_id = TaskContext.get().partitionId()
    shard_name = f"shard-{shard_id:06d}-{uuid4().hex}"
    token_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
    fs, path = _resolve_file_system(url)
    fs.create_dir(path)

    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{shard_name}.tokens") as token_file,
        fs.open_output_stream(f"{path}/{shard_name}.offsets") as offset_file,
        fs.open_output_stream(f"{path}/{shard_name}.doc_ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            for token_ids in map(encoder.encode, iter_slices(batch["text"])):
                token_file.write(
                    np.insert(
                        token_ids.values.astype(token_dtype),
                        token_ids.offsets[1:],
                        end_id,
                    )
                )
                offset_file.write(
                    (n_tokens + np.cumsum(token_ids.lengths + 1)).astype("<u8")
                )
                n_documents += len(token_ids)
                n_tokens += len(token_ids.values) + len(token_ids)
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [shard_name],
            "id_bytes": pa.array([token_dtype.itemsize], pa.int32()),
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(
    url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(url)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{path}/{shard['name']}"
        id_bytes = shard["id_bytes"]
        with (
            fs.open_input_file(f"{stem}.tokens") as token_file,
            fs.open_input_file(f"{stem}.offsets") as offset_file,
            fs.open_input_file(f"{stem}.doc_ids") as doc_id_file,
        ):
            if (token_file.size(), offset_file.size()) != (
                id_bytes * shard["n_tokens"],
                8 * (shard["n_documents"] + 1),
            ):
                raise OSError(
                    f"the files of {stem} do not have the sizes that the manifest gives"
                )
            offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
            non_null_ids = pa.array(np.frombuffer(doc_id_file.read(), "<i8"))
            doc_ids = pa.concat_arrays(
                [
                    pa.nulls(shard["n_documents"] - len(non_null_ids), pa.int64()),
                    non_null_ids,
                ]
            )

            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _TOKENS_PER_BATCH, prepend=-1)
            )
            for start, end in pairwise([*batch_starts, len(doc_ids)]):
                bounds = offsets[start : end + 1]
                token_ids = np.frombuffer(
                    token_file.read_buffer(id_bytes * int(bounds[-1] - bounds[0])),
                    f"<u{id_bytes}",
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": Ragged(
                            token_ids.astype("<u4"), bounds - bounds[0]
                        ).to_binary(),
                    }
                )
