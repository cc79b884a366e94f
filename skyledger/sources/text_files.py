"""Restore archived deliveries, stored as one row per line, to text files for ingestion."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import storage
from skyledger.sources.file_bytes import concatenate_ranges, whole
from skyledger.sources.landing import (
    ENCODED_NAMES_MARK,
    create_lookup_df,
    encode_file_name,
)
from skyledger.sources.storage import FileEntry
from skyledger.sources.tables import read_table


def _list_part_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the part files of a Spark write, sorted by task and then by file index within the task."""

    def get_sort_key(part: FileEntry) -> tuple[int, ...]:
        return tuple(
            map(int, re.match(r"part-(\d+)-.*[.-]c(\d+)\.", part.name).groups())
        )

    return sorted(storage.list_folder(spark, folder), key=get_sort_key)


def _write_text_files(
    lines_df: DataFrame, folder: str, file_names: Sequence[str]
) -> None:
    """Write each named file from `lines_df` (file_name, line_no, line_text). Files with no lines are created empty.

    Lines are range-partitioned, sorted and written as part files, so large files are spread across tasks. The parts
    are concatenated in a hidden staging folder, and each file is renamed into place only once it is complete.
    """
    spark = lines_df.sparkSession
    file_numbers = [
        {"file_name": name, "file_no": file_no}
        for file_no, name in enumerate(file_names)
    ]
    with storage.temporary_folder(spark, "_unfinished", inside=folder) as staging_dir:
        (
            lines_df.filter("line_text IS NOT NULL")
            .join(
                create_lookup_df(spark, file_numbers, "file_name string, file_no int"),
                "file_name",
            )
            .repartitionByRange("file_no", "line_no")
            .sortWithinPartitions("file_no", "line_no")
            .select("file_no", "line_text")
            .write.partitionBy("file_no")
            .text(f"{staging_dir}/parts", compression="none", lineSep="\n")
        )
        parts_by_path = {
            f"{staging_dir}/{file_no}": _list_part_files(
                spark, f"{staging_dir}/parts/file_no={file_no}"
            )
            for file_no in range(len(file_names))
        }
        concatenate_ranges(
            spark,
            {
                temp_path: list(map(whole, parts))
                for temp_path, parts in parts_by_path.items()
                if len(parts) > 1
            },
        )
        for name, (temp_path, parts) in zip(file_names, parts_by_path.items()):
            path = f"{folder}/{encode_file_name(name)}"
            if parts:
                storage.publish_file(
                    spark, temp_path if len(parts) > 1 else parts[0].path, path
                )
            else:
                storage.write_text(spark, path, "")


def restore_landing_folder(archive_df: DataFrame, folder: str) -> None:
    """Restore the archived files to `folder`, overwriting any files with the same names.

    An archive may contain file names that Spark cannot read, so names are encoded and a marker file records this.
    """
    file_names = sorted(
        row.file_name for row in archive_df.select("file_name").distinct().collect()
    )
    storage.write_text(archive_df.sparkSession, f"{folder}/{ENCODED_NAMES_MARK}", "")
    _write_text_files(archive_df, folder, file_names)


def land_next_delivery(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Restore the files archived in `data_dir`'s csv_next_delivery to a folder created by `landing_folder_of`."""
    restore_landing_folder(read_table(spark, data_dir, "csv_next_delivery"), folder)


@contextmanager
def landing_folder_of(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary landing folder containing the files archived in `data_dir`'s csv_lines."""
    with storage.temporary_folder(spark, "landing") as folder:
        restore_landing_folder(read_table(spark, data_dir, "csv_lines"), folder)
        yield folder
