"""Test helpers that temporarily corrupt files to verify that a job does not access them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from tallybeam.storage.tables import Table


@contextmanager
def unreadable(*files: Path) -> Iterator[None]:
    """Temporarily zero-fill the files, preserving their size and modification time."""

    def write_preserving_mtime(file: Path, content: bytes) -> None:
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(content)
        os.utime(file, ns=(mtime_ns, mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        write_preserving_mtime(file, bytes(len(content)))
    yield
    for file, content in original_contents.items():
        write_preserving_mtime(file, content)


@contextmanager
def left_alone(table: Table, partition: str) -> Iterator[None]:
    """Fail if the partition is read or rewritten inside the context."""
    partition_dir = table.folders()[partition]
    with unreadable(*Path(partition_dir).glob("*.parquet")):
        yield
    assert table.folders()[partition] == partition_dir
