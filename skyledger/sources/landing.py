"""Discover landing files and read their lines with line numbers, using multiple tasks per file."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.csv_line import csv_fields
from skyledger.operators.frames import aggregate, project
from skyledger.session import get_scan_parallelism_conf, create_local_df
from skyledger.sources import storage
from skyledger.sources.storage import FileEntry

log = logging.getLogger(__name__)

# Marker file for folders whose file names are encoded by `encode_file_name`, such as those restored from an archive.
ENCODED_NAMES_MARK = "_encoded_names"
# Per-file and per-split lookup tables are broadcast up to this many values (about 100 MB) and shuffled above that.
MAX_BROADCAST_VALUES = 8_000_000


@dataclass(frozen=True)
class FileSummary:
    """A non-empty file's header line, parsed header fields and line count excluding the header."""

    header: str
    header_fields: list[str]
    row_count: int


@dataclass(frozen=True)
class NumberedLines:
    """`rows` has file_name, line_no (0 is the header) and line_text. `files` is sorted by name."""

    rows: DataFrame
    files: dict[str, FileSummary]


@dataclass(frozen=True)
class Deliveries:
    """The `files` to load, sorted by name, and the names of files skipped as unreadable (`passed_over`)."""

    files: list[FileEntry]
    passed_over: list[str]


def is_readable(file_name: str) -> bool:
    """Check whether Spark can read a file with this name. Spark ignores hidden files, and Hadoop rejects colons."""
    return not storage.is_hidden(file_name) and ":" not in file_name


def encode_file_name(file_name: str) -> str:
    """Percent-encode an archived file's name so that Spark can read the file."""
    return re.sub(r"^[_.]|[%:]", lambda match: f"%{ord(match.group()):02X}", file_name)


def to_delivery_entries(
    spark: SparkSession, sizes: Mapping[str, int]
) -> list[FileEntry]:
    """Convert a path-to-size mapping into file entries with their original (decoded) names, sorted by name."""
    folders = {path.rpartition("/")[0] for path in sizes}
    encoded_folders = {
        folder
        for folder in folders
        if storage.exists(spark, f"{folder}/{ENCODED_NAMES_MARK}")
    }
    files = []
    for path, size in sizes.items():
        folder, _, name = path.rpartition("/")
        files.append(
            FileEntry(
                unquote(name) if folder in encoded_folders else name,
                path,
                size,
                is_folder=False,
            )
        )
    return sorted(files, key=lambda file: file.name)


def _find_matching_files(
    spark: SparkSession, folder: str, patterns: Collection[str]
) -> Deliveries:
    entries = storage.list_folder(spark, folder, with_hidden=True)
    sizes = {
        entry.path: entry.size
        for entry in entries
        if not entry.is_folder and entry.name != ENCODED_NAMES_MARK
    }
    deliveries = Deliveries([], [])
    for file in to_delivery_entries(spark, sizes):
        if not any(fnmatchcase(file.name, pattern) for pattern in patterns):
            continue
        if is_readable(file.path.rpartition("/")[2]):
            deliveries.files.append(file)
        else:
            log.warning(
                "Passing over %s: Spark can't read a name that starts with _ or . or has a colon",
                file.path,
            )
            deliveries.passed_over.append(file.name)
    return deliveries


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> list[FileEntry]:
    """List the readable files in `folder` that match the case-sensitive glob `pattern`, sorted by name."""
    return _find_matching_files(spark, folder, [pattern]).files


def find_deliveries(
    spark: SparkSession, folder: str, pattern: str, years: Sequence[int] = ()
) -> Deliveries:
    """Find files matching `pattern`, where `{year}` expands to each of `years`, or to any year if none are given.

    A missing folder raises FileNotFoundError so that a mistyped path isn't mistaken for an empty landing folder.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"No landing folder at {folder}")
    return _find_matching_files(
        spark,
        folder,
        {pattern.replace("{year}", str(year)) for year in years or ["[0-9]" * 4]},
    )


def parse_year_from_name(file_name: str) -> int | None:
    """Split the file name on `_` and `.` and return the first token of exactly four digits, if any."""
    return next(
        (
            int(token)
            for token in re.split(r"[_.]", file_name)
            if re.fullmatch("[0-9]{4}", token)
        ),
        None,
    )


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a lookup DataFrame of file or split metadata, broadcast if small enough to avoid shuffling the lines."""
    value_count = sum(
        len(value) if isinstance(value, list) else 1
        for row in rows
        for value in row.values()
    )
    lookup_df = create_local_df(spark, rows, ddl)
    return F.broadcast(lookup_df) if value_count <= MAX_BROADCAST_VALUES else lookup_df


def _session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and deterministic input splits.

    Spark sizes splits by the current core count, which changes as executors are added or removed.
    """
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (get_scan_parallelism_conf(spark) | spark.conf.getAll).items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def read_lines(spark: SparkSession, files: Sequence[FileEntry]) -> NumberedLines:
    """Read and number each file's lines without sorting or shuffling them. Empty files produce no lines or summary.

    A first pass counts the lines in each split and extracts the headers. It collects one row per split, no more
    than the driver already holds to plan the scan. A line's number is its index within its split plus the line
    count of the file's preceding splits. Invalid UTF-8 bytes become replacement characters.
    """
    original_names = {file.path.rpartition("/")[2]: file.name for file in files}
    lines_df = project(
        _session_with_fixed_splits(spark).read.text(
            [storage.escape_glob(file.path) for file in files]
        ),
        scanned_name="_metadata.file_name",
        split_start="_metadata.file_block_start",
        place="monotonically_increasing_id()",
        line_text="value",
        maybe_header="IF(_metadata.file_block_start = 0, value, NULL)",
    )
    split_stats_df = aggregate(
        lines_df,
        "scanned_name",
        "split_start",
        first_place="min(place)",
        last_place="max(place)",
        header="make_valid_utf8(min_by(maybe_header, place))",
    )
    splits = project(split_stats_df, "*", header_fields=csv_fields("header")).collect()
    summaries: dict[str, FileSummary] = {}
    split_offsets = []
    for split in sorted(splits, key=lambda split: split.split_start):
        # `_metadata.file_name` is URI-encoded.
        name = original_names[unquote(split.scanned_name)]
        previous = summaries.get(
            name, FileSummary(split.header, split.header_fields, row_count=-1)
        )
        summaries[name] = replace(
            previous,
            row_count=previous.row_count + split.last_place - split.first_place + 1,
        )
        split_metadata = {
            key: split[key]
            for key in ("scanned_name", "split_start", "first_place", "last_place")
        }
        split_offsets.append(
            {
                **split_metadata,
                "file_name": name,
                "first_line_no": previous.row_count + 1,
            }
        )
    ddl = """scanned_name string, split_start bigint, first_place bigint, last_place bigint, file_name string,
        first_line_no bigint"""
    joined_df = create_lookup_df(spark, split_offsets, ddl).join(
        lines_df, ["scanned_name", "split_start"], "right"
    )

    def with_bounds_check(expr: str) -> str:
        return f"IF(place >= first_place AND place <= last_place, {expr}, raise_error('A file changed while read'))"

    numbered_df = joined_df.selectExpr(
        f"{with_bounds_check('file_name')} AS file_name",
        f"{with_bounds_check('first_line_no + place - first_place')} AS line_no",
        "make_valid_utf8(line_text) AS line_text",
    )
    return NumberedLines(numbered_df, dict(sorted(summaries.items())))
