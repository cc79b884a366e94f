"""Utilities for reading documents and passing their text to NumPy and Arrow in size-bounded batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.llm.ragged import slices_by_weight
from skyledger.operators.frames import aggregate, project
from skyledger.session import parse_schema, session_settings
from skyledger.sources import storage

# A Python worker holds a few arrays with an entry per word or byte of its current batch. A text over the limit is
# never truncated; it forms its own batch.
BATCH_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

# Use one task per block up to this count. Above it, tasks process several blocks to avoid fragmenting shuffles.
_SINGLE_BLOCK_TASKS = 2000
_BLOCKS_PER_TASK = 8
_MAX_TASKS = 200_000
# Duplicates of a row may fill one bucket of a partition before overflowing into the next partition.
_BUCKETS_PER_PARTITION = 4
_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once the rows are written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Larger Arrow batches would only sit in JVM and Python buffers waiting to be sliced.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES - (256 << 10)),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(storage.escape_glob(f"{data_dir}/{table_name}.parquet"))


def whole_text(column: Column | str = "text") -> Column:
    """Sanitize a text column: nulls become empty strings and invalid UTF-8 bytes become replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        F.col("doc_id").cast("bigint"), whole_text().alias("text")
    )


def held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id, cast to a string, falls into `fold`. A null doc_id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def materialize(df: DataFrame, label: str, subdir: str | None = None) -> DataFrame:
    """Write `df` to shared storage, optionally under `subdir`, and read it back."""
    with session_settings(df.sparkSession, _WRITE_CONF):
        return storage.materialize(df, label, subdir)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(parse_schema(ddl))


def iter_batch_slices(*columns: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices in which the given string or binary columns total at most `limit` bytes.

    Workers are reused across tasks and Arrow retains its peak allocation, so unused memory is freed after each slice.
    """
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns)
    for row_slice in slices_by_weight(sizes, limit):
        yield row_slice
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    ddl: str,
    by: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each batch of rows, sized by the bytes in column `by`, and return the columns it produces."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch[by], limit=limit):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, ddl)


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    limit: int = BATCH_BYTES,
    n_texts: int = 1,
    once: bool = False,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in batches. Its first `n_texts` arguments are sanitized by `whole_text`.

    If `once` is set, the UDF is marked nondeterministic so that Spark doesn't recompute it for a filter on its result.
    """

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        row_slices = iter_batch_slices(*columns[:n_texts], limit=limit)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    udf = F.arrow_udf(apply_in_batches, return_type)
    udf = udf.asNondeterministic() if once else udf
    return lambda *columns: udf(*map(whole_text, columns[:n_texts]), *columns[n_texts:])


def _replicate_rows(
    counts_df: DataFrame, hash_col: str, bucket_size_expr: str, n_tasks: int
) -> DataFrame:
    """Replicate each row `n_copies` times, in buckets numbered by `share`, spreading each row's work across tasks."""
    sized_df = project(
        counts_df,
        "*",
        per_share=bucket_size_expr,
        last_share=f"(n_copies - 1) DIV {bucket_size_expr}",
    )
    n_salts = "(floor(sqrt(last_share)) + 1)"
    salted_df = project(
        sized_df, "*", lane=f"explode(sequence(0L, {n_salts} - 1))"
    ).repartition(n_tasks, hash_col, "lane")
    buckets_df = project(
        salted_df, "*", share=f"explode(sequence(lane, last_share, {n_salts}))"
    )
    return project(
        buckets_df,
        "*",
        copy="explode(sequence(1L, least(per_share, n_copies - share * per_share)))",
    )


def assign_balanced_partitions(
    df: DataFrame,
    partition_col: str,
    weight: str,
    part_weight: int,
    min_partitions: int = 1,
) -> tuple[DataFrame, int]:
    """Return `df` with partition ids in `partition_col`, and the partition count, targeting `part_weight` each.

    Rows are assigned by a hash of all their columns, so the assignment is stable on recomputation. A row with enough
    duplicates to skew its partition is collapsed to a count, then replicated across consecutive partitions.
    """
    bucket_weight = max(part_weight // _BUCKETS_PER_PARTITION, 1)
    hashed_df = df.withColumn(partition_col, F.xxhash64(*df.columns))
    hash_stats_df = aggregate(
        hashed_df, partition_col, lot_weight=f"sum({weight})", n_copies="count(1)"
    )
    is_skewed = f"n_copies > 1 AND lot_weight > {bucket_weight}"
    total_weight, n_skewed = hash_stats_df.selectExpr(
        "coalesce(sum(lot_weight), 0)", f"count_if({is_skewed})"
    ).first()
    n_partitions = max(math.ceil(total_weight / part_weight), min_partitions)
    if n_skewed:
        skewed_keys_df = materialize(
            hash_stats_df.where(is_skewed).select(partition_col), "repeated-hashes"
        )
        counts_df = aggregate(
            hashed_df.join(skewed_keys_df, partition_col, "left_semi"),
            *hashed_df.columns,
            n_copies="count(1)",
        )
        bucket_size_expr = f"greatest({bucket_weight} DIV ({weight}), 1)"
        replicated_df = _replicate_rows(
            materialize(counts_df, "repeated-rows"),
            partition_col,
            bucket_size_expr,
            min(n_partitions, _SINGLE_BLOCK_TASKS),
        )
        salted_df = project(
            replicated_df,
            *df.columns,
            **{partition_col: f"{partition_col} DIV 2 + share"},
        )
        hashed_df = salted_df.unionByName(
            hashed_df.join(skewed_keys_df, partition_col, "left_anti")
        )
    return (
        project(
            hashed_df,
            *df.columns,
            **{partition_col: f"int(pmod({partition_col}, {n_partitions}))"},
        ),
        n_partitions,
    )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned evenly into `count` blocks, each small enough to process in memory.

    Used to join texts with a table that is too large to broadcast, without exploding them into one row per word: each
    block looks up its distinct keys once and is then cogrouped with the results. Duplicate texts, duplicate rows, a
    large source and null ids do not cause skew.
    """

    rows: DataFrame
    count: int
    n_tasks: int

    @classmethod
    def of(
        cls, documents_df: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> DocumentBlocks:
        parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
        df, n_blocks = assign_balanced_partitions(
            select_texts(documents_df),
            "block",
            "octet_length(text) + 64L",
            block_bytes,
            parallelism,
        )
        return cls(
            df,
            n_blocks,
            min(
                n_blocks,
                max(n_blocks // _BLOCKS_PER_TASK, _SINGLE_BLOCK_TASKS),
                _MAX_TASKS,
            ),
        )

    def grouped(self, df: DataFrame | None = None, by: str = "block") -> GroupedData:
        """Group `df` (default: the documents) by a column of ids below `count`, assigned round-robin to tasks."""
        return (
            (self.rows if df is None else df)
            .repartitionById(self.n_tasks, by)
            .groupBy(by)
        )
