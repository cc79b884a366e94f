"""Count the tokens per document in flat token files, which contain only token ids and have no index.

Files are split into blocks, and each task scans its blocks for the document separator id. A prefix scan over one
summary row per block then gives each block the number of documents that ended before it and the end offset of the
last one, so a document may span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import arrow_schema, materialize
from skyledger.operators.frames import aggregate, project
from skyledger.sources import storage
from skyledger.sources.file_bytes import read_range

BLOCK_TOKENS = 4 << 20

_BLOCKS_PER_TASK = 16
_SCAN_WIDTH = 1024
_ENDS = "file string, block bigint, ends array<bigint>, open_end bigint"


def _find_document_ends(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_type: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Return, per block, the exclusive end offsets (in tokens from the file start) of the documents that end in it.

    `open_end` is the file's length in tokens if the block ends a final document that has no trailing separator.
    """
    listing = spark.read.load(
        storage.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    files = project(
        listing, file="path", file_tokens=f"length DIV {id_type.itemsize}"
    ).filter("file_tokens > 0")
    blocks = project(
        files, "*", block=f"explode(sequence(0L, (file_tokens - 1) DIV {block_tokens}))"
    )
    schema = arrow_schema(_ENDS)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block"] * block_tokens
            stop = min(start + block_tokens, block["file_tokens"])
            content = read_range(
                block["file"], start * id_type.itemsize, stop * id_type.itemsize
            )
            is_end = np.frombuffer(content, id_type) == separator
            is_unterminated = stop == block["file_tokens"] and not is_end[-1]
            is_end[-1] |= is_unterminated
            boundaries = {
                "ends": start + 1 + np.flatnonzero(is_end),
                "open_end": stop if is_unterminated else None,
            }
            yield pa.RecordBatch.from_pylist([block | boundaries], schema)

    n_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )
    return blocks.repartition(n_partitions, "file", "block").mapInArrow(
        scan_blocks, _ENDS
    )


def _exclusive_prefix_scan(
    summaries: DataFrame, within: str, order_by: str
) -> DataFrame:
    """Add the sum of `n_ended` and the maximum `last_end` over the preceding rows of each window partition."""
    window = f"OVER (PARTITION BY {within} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return project(
        summaries,
        "*",
        n_before=f"coalesce(sum(n_ended) {window}, 0)",
        start=f"coalesce(max(last_end) {window}, 0)",
    )


def _compute_block_offsets(document_ends: DataFrame) -> DataFrame:
    """Return, per block, the number of preceding documents and the start offset of its first document.

    The scan has two levels so that a huge file isn't processed by a single task.
    """
    summary_exprs = {"n_ended": "size(ends)", "last_end": "try_element_at(ends, -1)"}
    summaries = project(
        document_ends, "file", "block", run=f"block DIV {_SCAN_WIDTH}", **summary_exprs
    )
    runs = aggregate(
        summaries, "file", "run", n_ended="sum(n_ended)", last_end="max(last_end)"
    )
    run_offsets = project(
        _exclusive_prefix_scan(runs, "file", "run"),
        "file",
        "run",
        n_before_run="n_before",
        run_start="start",
    )
    joined = _exclusive_prefix_scan(summaries, "file, run", "block").join(
        run_offsets, ["file", "run"]
    )
    return project(
        joined,
        "file",
        "block",
        n_before="n_before_run + n_before",
        first_start="greatest(run_start, start)",
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in `folder`: file, position (0-based within the file), start, n_tokens, terminated.

    `start` is the document's token offset in its file, and `n_tokens` excludes the separator. Consecutive separators
    produce an empty document. Ids after a file's last separator form a document that isn't `terminated`, and trailing
    bytes shorter than an id are ignored. Empty files, an empty folder, and names starting with `_` or `.` give no rows.
    """
    document_ends = materialize(
        _find_document_ends(spark, folder, separator, np.dtype(id_type), block_tokens),
        "document-ends",
    )
    blocks = document_ends.join(
        _compute_block_offsets(document_ends), ["file", "block"]
    )
    bounds_expr = "transform(ends, (stop, at) -> struct(at, IF(at = 0, first_start, ends[at - 1]) AS start, stop))"
    documents = blocks.selectExpr(
        "file", "n_before", "open_end", f"inline({bounds_expr}) AS (at, start, stop)"
    )
    return project(
        documents,
        "file",
        position="n_before + at",
        start="start",
        n_tokens="stop - start - IF(stop <=> open_end, 0, 1)",
        terminated="NOT stop <=> open_end",
    )


def summarize_token_counts(counts: DataFrame) -> DataFrame:
    """Summarize `count_tokens` per file: n_documents, n_tokens, longest document, and whether all are terminated."""
    size_aggregates = {
        "n_documents": "count(1)",
        "n_tokens": "sum(n_tokens)",
        "longest": "max(n_tokens)",
    }
    return aggregate(counts, "file", **size_aggregates, complete="every(terminated)")
