"""Rule-based parsing of the string columns of a wide table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.functions import clocks, spelling
from skyledger.operators.frames import project

# Maps each output column to its parsing rule and source string column.
ParseSpecs = Mapping[str, tuple[Callable[[str], str], str]]

_PARSERS = {
    spelling.number: (spelling.parse_number, pa.float64()),
    spelling.integer: (spelling.parse_integer, pa.int32()),
    spelling.identifier: (spelling.parse_identifier, pa.int64()),
    clocks.leading_clock: (clocks.parse_leading_clock, pa.string()),
    clocks.leading_hour: (clocks.parse_leading_hour, pa.int32()),
}
# Each task caches up to this many parsed values per rule across batches. Only short inputs are cached.
_PARSE_CACHE_SIZE = 1 << 15
_MAX_CACHED_VALUE_BYTES = 32


def read_columns(
    rows: DataFrame, kept: Sequence[str], readings: ParseSpecs
) -> DataFrame:
    """Select the `kept` columns, followed by one parsed column per entry in `readings`. Spark prunes unused ones."""
    return project(
        rows,
        *kept,
        **{
            name: rule(f"string(`{column}`)")
            for name, (rule, column) in readings.items()
        },
    )


def read_columns_in_batches(
    rows: DataFrame, kept: Sequence[str], readings: ParseSpecs
) -> DataFrame:
    """Compute the same result as `read_columns` in Arrow batches, for jobs that use every parsed column.

    Only each column's distinct values in a batch are parsed, which avoids a regex match for every cell.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = {
            rule: make_cached_parser(*parser_args)
            for rule, parser_args in _PARSERS.items()
        }
        parsers[spelling.non_empty] = without_empty
        for batch in batches:
            parsed_arrays = (
                parsers[rule](batch[column]) for rule, column in readings.values()
            )
            yield pa.record_batch(
                [*(batch[name] for name in kept), *parsed_arrays],
                names=[*kept, *readings],
            )

    # Preserve the input column order to avoid an extra projection before the Arrow conversion.
    column_order = [column.lower() for column in rows.columns]
    source_columns = sorted(
        {column for _, column in readings.values()},
        key=lambda column: column_order.index(column.lower()),
    )
    string_df = project(
        rows, *kept, **{column: f"string(`{column}`)" for column in source_columns}
    )
    return string_df.mapInArrow(
        parse_batches, read_columns(rows, kept, readings).schema
    )


def make_cached_parser(
    parse: Callable[[str], Any], value_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    """Return a string array parser that calls `parse` at most once per distinct value in an array. Nulls are preserved."""

    def parse_bytes(raw: bytes) -> Any:
        return parse(raw.decode(errors="replace"))

    parse_cached = lru_cache(_PARSE_CACHE_SIZE)(parse_bytes)

    def parse_array(cells: pa.Array) -> pa.Array:
        encoded = cells.dictionary_encode()
        distinct_values = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        parsed_values = [
            (
                parse_cached(raw)
                if len(raw) <= _MAX_CACHED_VALUE_BYTES
                else parse_bytes(raw)
            )
            for raw in distinct_values
        ]
        return pa.array(parsed_values, value_type).take(encoded.indices)

    return parse_array


def without_empty(cells: pa.Array) -> pa.Array:
    """Replace empty strings with null. This is the Arrow equivalent of `non_empty`."""
    return pc.if_else(pc.equal(cells, ""), None, cells)
