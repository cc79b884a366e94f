"""Parse raw CSV lines into records with the 109 source fields, using each file's own header."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.functions.csv_line import split_lines
from skyledger.operators.frames import project
from skyledger.schemas import RAW_COLUMNS
from skyledger.session import parse_schema
from skyledger.sources.landing import (
    FileSummary,
    NumberedLines,
    create_lookup_df,
    parse_year_from_name,
)

_FILE_METADATA_SCHEMA = (
    "source_file string, name_year int, rows_before bigint, layout int"
)
_RECORD_SCHEMA = f"""source_file string, row_index bigint, load_order bigint, name_year int, read_at timestamp_ntz,
    is_blank boolean, is_short boolean, {", ".join(f"{column} string" for column in RAW_COLUMNS)}"""
# Sentinel position for a field missing from the header. It is out of range for any line.
_MISSING_POSITION = 2**31


def header_names(summary: FileSummary) -> list[str]:
    """Normalize header fields to bronze column names. A blank name keeps its position but maps to no column."""
    return [field.strip(" \t").lower() for field in summary.header_fields]


def _get_column_positions(names: Sequence[str]) -> list[int]:
    return [
        names.index(column) if column in names else _MISSING_POSITION
        for column in RAW_COLUMNS
    ]


def _parse_records(
    lines: pa.RecordBatch, header_widths: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Parse a batch of lines into the source fields. `header_widths` and `positions` are indexed by layout ID."""
    fields = split_lines(lines["line_text"])
    layout_ids = lines["layout"].to_numpy()
    offsets = fields.offsets.to_numpy()
    starts = offsets[:-1]
    field_counts = np.diff(offsets)
    columns = {
        name: lines[name]
        for name in lines.schema.names
        if name not in ("line_text", "layout")
    }
    columns |= {
        "is_blank": pa.array(field_counts == 0),
        "is_short": pa.array(field_counts < header_widths[layout_ids]),
    }
    for column, position_by_layout in zip(RAW_COLUMNS, positions.T):
        field_positions = position_by_layout[layout_ids]
        columns[column] = fields.values.take(
            pa.array(starts + field_positions, mask=field_positions >= field_counts)
        )
    return pa.record_batch(columns)


def read_records(
    lines: NumberedLines,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    ddl: str = _RECORD_SCHEMA,
) -> DataFrame:
    """Return one row per data line, with source fields as raw strings. Empty fields stay empty; missing ones are null.

    Each row also has source_file, row_index (1-based within its file), load_order (1-based across all files),
    name_year (parsed from the file name), read_at, is_blank and is_short (fewer fields than named header columns).
    Each line is tagged with its header's layout ID, so a single scan handles files with different column orders.
    `transform` maps each parsed batch to the `ddl` schema in the same pass, avoiding extra projections of wide rows.
    """
    spark = lines.rows.sparkSession
    file_metadata = []
    layout_ids = {}
    row_offset = 0
    for name, summary in lines.files.items():
        layout = layout_ids.setdefault(tuple(header_names(summary)), len(layout_ids))
        file_metadata.append(
            {
                "source_file": name,
                "name_year": parse_year_from_name(name),
                "rows_before": row_offset,
                "layout": layout,
            }
        )
        row_offset += summary.row_count
    header_widths = np.array([sum(map(bool, names)) for names in layout_ids])
    positions = np.array(
        [_get_column_positions(names) for names in layout_ids], np.int64
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_parse_records(batch, header_widths, positions) for batch in batches)
        return map(transform, records) if transform else records

    data_lines_df = project(
        lines.rows.filter("line_no > 0"),
        "line_text",
        source_file="file_name",
        row_index="line_no",
    )
    return project(
        data_lines_df.join(
            create_lookup_df(spark, file_metadata, _FILE_METADATA_SCHEMA), "source_file"
        ),
        "line_text",
        "layout",
        "source_file",
        "row_index",
        load_order="rows_before + row_index",
        name_year="name_year",
        read_at="localtimestamp()",
    ).mapInArrow(parse_batches, parse_schema(ddl))
