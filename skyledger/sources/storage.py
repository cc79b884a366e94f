"""Folder and small-file utilities for the cluster's configured Hadoop file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# On these stores, uploads are atomic but renames are not.
_OBJECT_STORES = ("s3:", "s3a:", "gs:")


@dataclass(frozen=True)
class FileEntry:
    name: str
    path: str
    size: int
    is_folder: bool


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path. Local paths use the raw file system to avoid writing .crc files."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:16]}"


def escape_glob(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def is_hidden(name: str) -> bool:
    """Return whether Spark readers ignore files with this name."""
    return name.startswith(("_", "."))


def list_folder(
    spark: SparkSession, folder: str, with_hidden: bool = False
) -> list[FileEntry]:
    """List the folder's entries, sorted by name."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        name = path.rpartition("/")[2]
        if with_hidden or not is_hidden(name):
            entries.append(FileEntry(name, path, status.getLen(), status.isDirectory()))
    return sorted(entries, key=lambda entry: entry.name)


def get_max_file_number(spark: SparkSession, folder: str, suffix: str) -> int:
    """Return the highest numeric file name in the folder, or 0. The listing is fetched from the JVM as one string."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    paths = _hadoop_class(spark, "FileUtil").stat2Paths(fs.listStatus(hadoop_path))
    listing = getattr(spark._jvm, "scala.runtime.ScalaRunTime").stringOf(paths)
    return max(
        map(int, re.findall(rf"/([0-9]+){re.escape(suffix)}(?:, |\)$)", listing)),
        default=0,
    )


def can_join_files(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def join_files(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Concatenate `parts` into a new file in the same folder using native concat, which removes the parts."""
    _write(spark, path, "")
    fs, hadoop_path = _resolve_path(spark, path)
    sources = spark.sparkContext._gateway.new_array(
        _hadoop_class(spark, "Path"), len(parts)
    )
    for index, part in enumerate(parts):
        sources[index] = _hadoop_class(spark, "Path")(part)
    fs.concat(hadoop_path, sources)


def publish_file(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the completed file `draft` to `path`, overwriting any existing file."""
    fs, target = _resolve_path(spark, path)
    source = _hadoop_class(spark, "Path")(draft)
    if fs.getUri().getScheme() != "file" and fs.exists(target):
        rename_enum = _hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = _hadoop_class(spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(source, target, options)
    elif not fs.rename(source, target):
        raise OSError(f"Could not rename {draft} to {path}")


def _write(
    spark: SparkSession, path: str, content: str, overwrite: bool = True
) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def _write_temp_file(spark: SparkSession, beside: str, content: str) -> str:
    folder, separator, _ = beside.rpartition("/")
    temp_path = f"{folder}{separator}{unique_name('_draft')}"
    _write(spark, temp_path, content)
    return temp_path


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small file atomically, so that readers never see partial content."""
    if path.startswith(_OBJECT_STORES):
        _write(spark, path, content)
    else:
        publish_file(spark, _write_temp_file(spark, path, content), path)


def write_text_if_absent(spark: SparkSession, path: str, content: str) -> bool:
    """Atomically create a small file if it does not exist. Only one concurrent writer gets True.

    This relies on a hard link on local or mounted file systems, a conditional upload on object stores, and a
    non-overwriting rename elsewhere.
    """
    fs, target = _resolve_path(spark, path)
    temp_path = None
    try:
        if path.startswith(_OBJECT_STORES):
            _write(spark, path, content, overwrite=False)
            return True
        temp_path = _hadoop_class(spark, "Path")(_write_temp_file(spark, path, content))
        if fs.getUri().getScheme() == "file":
            getattr(spark._jvm, "java.nio.file.Files").createLink(
                *(
                    fs.pathToFile(hadoop_path).toPath()
                    for hadoop_path in (target, temp_path)
                )
            )
        elif fs.exists(target) or not fs.rename(temp_path, target):
            raise OSError(f"Could not create {path}")
        return True
    except (OSError, Py4JJavaError):
        if fs.exists(target):
            return False
        raise
    finally:
        if temp_path is not None:
            fs.delete(temp_path, False)


def read_first_bytes(spark: SparkSession, path: str, size: int = 2**31 - 1) -> bytes:
    """Read up to `size` bytes from the start of a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    return read_first_bytes(spark, path).decode() if exists(spark, path) else None


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    content = read_text(spark, path)
    return None if content is None else json.loads(content)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(label)}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, inside: str | None = None
) -> Iterator[str]:
    """Create a unique subfolder of `inside` (default: the shared folder) and delete only that subfolder on exit."""
    temp_dir = make_folder(
        spark, f"{inside or get_shared_folder(spark)}/{unique_name(label)}"
    )
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str, inside: str | None = None) -> DataFrame:
    """Write `rows` to Parquet under `inside` (default: the shared folder) and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner accurate size
    statistics for choosing between a broadcast join and a shuffle join with skew handling.
    The output is deleted along with `inside` if given, or otherwise when the application exits.
    """
    spark = rows.sparkSession
    path = f"{inside or get_shared_folder(spark)}/{unique_name(label)}"
    rows.write.parquet(path)
    if inside is None:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
