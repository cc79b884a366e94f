"""Byte-level file operations that Spark has no built-in for: checksums and byte range concatenation.

They run on executors and stream through a fixed-size buffer, so memory use doesn't limit file size.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators.frames import aggregate
from skyledger.session import parse_schema, create_local_df
from skyledger.sources import storage
from skyledger.sources.storage import FileEntry

# Files are copied and hashed in blocks of this size. Block-based checksums depend on this value.
BLOCK_BYTES = 128 << 20

_BUFFER_BYTES = 1 << 20
_LOCAL_SCHEME = "file:"
_BYTE_RANGE_SCHEMA = "struct<path: string, start: bigint, stop: bigint, then: binary>"

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ByteRange(NamedTuple):
    """The byte range [`start`, `stop`) of a file, followed by the optional suffix `then`."""

    path: str
    start: int
    stop: int
    then: bytes = b""

    @property
    def size(self) -> int:
        return self.stop - self.start + len(self.then)

    def blocks(self, block_bytes: int) -> list[ByteRange]:
        *leading, last = range(self.start, self.stop, block_bytes) or [self.start]
        return [
            *(ByteRange(self.path, start, start + block_bytes) for start in leading),
            self._replace(start=last),
        ]


def whole(file: FileEntry) -> ByteRange:
    return ByteRange(file.path, 0, file.size)


def checksums(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return each file's `file_name` and SHA-256 `checksum`. Files are hashed in parallel, each by a single task."""
    return _compute_block_checksums(
        spark, {file.name: [whole(file)] for file in files}
    ).select("file_name", "checksum")


def block_checksums(
    spark: SparkSession, files: Sequence[FileEntry], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each file's `file_name` and composite `checksum`, hashing its blocks in parallel.

    The checksum is the SHA-256 of the blocks' hex SHA-256 digests, concatenated in block order.
    """
    blocks_df = _compute_block_checksums(
        spark, {file.name: whole(file).blocks(block_bytes) for file in files}
    )
    ordered_checksums = "sort_array(collect_list(struct(block, checksum))).checksum"
    return aggregate(
        blocks_df,
        "file_name",
        checksum=f"sha2(array_join({ordered_checksums}, ''), 256)",
    )


def get_line_boundaries(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return `path`, `body_start` and `is_ended` for each non-empty file.

    `body_start` is the byte offset of the second line. `is_ended` is true if the file ends with LF.
    """
    file_rows = ({"path": file.path, "size": file.size} for file in files if file.size)
    return _map_rows(
        create_local_df(spark, file_rows, "path string, size bigint"),
        _find_line_boundaries,
        "path string, body_start bigint, is_ended boolean",
    )


def concatenate_ranges(
    spark: SparkSession,
    ranges_by_target: Mapping[str, Sequence[ByteRange]],
    in_place: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Create each target file by concatenating its byte ranges in order. Task retries are idempotent.

    Blocks are copied in parallel. On a mounted file system, each is written directly at its offset unless `in_place`
    is false. Otherwise each is written to a part file next to the target, and the storage backend concatenates the
    parts without copying them. If neither is possible, a single task writes the target sequentially.
    """
    copies, parts_by_target = [], {}
    for target, ranges in ranges_by_target.items():
        blocks = [
            block
            for byte_range in ranges
            if byte_range.size
            for block in byte_range.blocks(block_bytes)
        ]
        if blocks and in_place and target.startswith(_LOCAL_SCHEME):
            offsets = accumulate((block.size for block in blocks), initial=0)
            copies += [
                {"target": target, "offset": pos, "ranges": [block]}
                for block, pos in zip(blocks, offsets)
            ]
        elif len(blocks) > 1 and storage.can_join_files(spark, target):
            parts_by_target[target] = [
                f"{target}.part-{index}" for index in range(len(blocks))
            ]
            copies += [
                {"target": part, "ranges": [block]}
                for part, block in zip(parts_by_target[target], blocks)
            ]
        else:
            copies.append({"target": target, "ranges": blocks})
    if copies:
        copies_df = create_local_df(
            spark,
            copies,
            f"target string, offset bigint, ranges array<{_BYTE_RANGE_SCHEMA}>",
        )
        _map_rows(copies_df, _copy_ranges, "target string").write.format("noop").mode(
            "append"
        ).save()
    for target, parts in parts_by_target.items():
        storage.join_files(spark, target, parts)


def read_range(path: str, start: int, stop: int) -> bytes:
    """Read the byte range [`start`, `stop`) of a file from within a task."""
    return b"".join(_chunks(path, start, stop))


def open_for_writing(path: str, offset: int | None = None):
    """Open a new file for writing from within a task.

    Only mounted file systems support writing at an `offset`, which allows concurrent writers.
    """
    filesystem, fs_path = _resolve_path(path)
    if offset is None:
        return filesystem.open_output_stream(fs_path, compression=None)
    stream = os.fdopen(os.open(fs_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    stream.seek(offset)
    return stream


def _map_rows(
    df: DataFrame, func: Callable[..., Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Apply `func` to each row on the executors, passing the columns as keyword arguments."""
    schema = to_arrow_schema(parse_schema(ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [func(**row) for row in batch.to_pylist()], schema
            )

    return df.mapInArrow(map_batches, ddl)


def _compute_block_checksums(
    spark: SparkSession, blocks_by_name: Mapping[str, Iterable[ByteRange]]
) -> DataFrame:
    block_rows = (
        {"file_name": name, "block": index, "content": block}
        for name, blocks in blocks_by_name.items()
        for index, block in enumerate(blocks)
    )
    blocks_df = create_local_df(
        spark, block_rows, f"file_name string, block int, content {_BYTE_RANGE_SCHEMA}"
    )
    return _map_rows(
        blocks_df,
        _compute_block_checksum,
        "file_name string, block int, checksum string",
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(_LOCAL_SCHEME):
        return fs.LocalFileSystem(), path.removeprefix(_LOCAL_SCHEME)
    scheme, _, rest = path.partition("://")
    authority, _, relative_path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


def _chunks(path: str, start: int, stop: int, then: bytes = b"") -> Iterator[bytes]:
    filesystem, fs_path = _resolve_path(path)
    with filesystem.open_input_file(fs_path) as file:
        for offset in range(start, stop, _BUFFER_BYTES):
            yield file.read_at(min(_BUFFER_BYTES, stop - offset), offset)
    yield then


def _compute_block_checksum(
    file_name: str, block: int, content: Mapping[str, Any]
) -> dict[str, Any]:
    digest = hashlib.sha256()
    for chunk in _chunks(**content):
        digest.update(chunk)
    return {"file_name": file_name, "block": block, "checksum": digest.hexdigest()}


def _find_line_boundaries(path: str, size: int) -> dict[str, Any]:
    """Find the second line's offset and check for a trailing LF.

    The first line may end with LF, CRLF or CR, matching Spark's text reader.
    """
    body_start = 0
    for chunk in _chunks(path, 0, size):
        if line_end := re.search(b"[\r\n]", chunk):
            offset = body_start + line_end.start()
            body_start = offset + (
                2 if read_range(path, offset, min(offset + 2, size)) == b"\r\n" else 1
            )
            break
        body_start += len(chunk)
    return {
        "path": path,
        "body_start": body_start,
        "is_ended": read_range(path, size - 1, size) == b"\n",
    }


def _copy_ranges(
    target: str, offset: int | None, ranges: Sequence[Mapping[str, Any]]
) -> dict[str, Any]:
    with open_for_writing(target, offset) as file:
        for byte_range in ranges:
            for chunk in _chunks(**byte_range):
                file.write(chunk)
    return {"target": target}
