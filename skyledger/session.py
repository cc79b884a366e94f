"""Spark session creation, configuration and shared session utilities."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.operators.frames import union_all

Result = TypeVar("Result")

# The JVM doesn't JIT-compile methods above this size, so one that cleans sixty fields would run interpreted.
CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Performance tuning only. These settings don't affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Casting and writing a wide row costs far more than its compressed size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One load generates more classes than the default codegen cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **CODEGEN_LIMIT_CONF,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_HEAP_MB_PER_CORE = 512

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which sets it.

    Spark's default 1 GB heap is too small to run a task on every core, so the heap of a JVM launched here scales with
    the core count. `spark.driver.memory` takes precedence, wherever it is set.
    """
    os.environ.setdefault(
        "SPARK_DRIVER_MEMORY", f"{1024 + _HEAP_MB_PER_CORE * (os.cpu_count() or 1)}m"
    )
    builder = SparkSession.builder.appName("skyledger").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master and master.startswith("local"):
        # Local Python workers import the package from its current location. On a cluster it ships via --py-files.
        builder = builder.config(
            "spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_scan_parallelism_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for a CPU-heavy scan: several partitions per core, unless the session already sets a minimum.

    Spark targets one task per core but usually creates a few more, and that second wave roughly doubles the runtime.
    """
    return {
        _MIN_PARTITIONS_KEY: spark.conf.get(
            _MIN_PARTITIONS_KEY,
            str(_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    }


@cache
def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata rows (files, log entries, totals). Keys not in `ddl` are ignored.

    Converting through Arrow produces a local relation whose size the planner knows, without starting a Python worker.
    """
    schema = parse_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_totals(*dfs: DataFrame) -> dict[str, Any]:
    """Run several single-row aggregates as one query and return their values keyed by column name."""
    rows = union_all(dfs, fill_missing=True).collect()
    return {
        name: next((row[name] for row in rows if row[name] is not None), None)
        for name in rows[0].asDict()
    }


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent Spark jobs in a thread pool so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
