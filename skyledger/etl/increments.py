"""High-watermark tracking for incremental loads.

Every layer assigns ids in load order and never reuses them. Each load records the last source id it read in the
target's table properties, in the same commit as the rows. The next load filters on that watermark, which lets
Parquet skip data using file statistics, so its cost scales with the new rows rather than the full history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.frames import aggregate
from skyledger.sources.tables import TableChange, TableProperties, Table

LAST_ID = "last_id"
HIGH_WATERMARK = "read_through"


@dataclass(frozen=True)
class Increment:
    """A batch of source rows to load, with its row count and id range."""

    rows: DataFrame
    id_column: str
    count: int
    first_id: int
    last_id: int

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> Increment:
        stats = aggregate(
            df, size="count(1)", low=f"min({id_column})", high=f"max({id_column})"
        ).first()
        return cls(df, id_column, stats.size, stats.low or 0, stats.high or 0)

    def new_id(self, offset: int) -> str:
        """Return a SQL expression that assigns target ids above `offset` in source order, without a shuffle."""
        return f"{self.id_column} - ({self.first_id}L) + 1 + ({offset}L)"

    def last_new_id(self, offset: int) -> int:
        """Return the highest id that `new_id` can assign."""
        return self.last_id - self.first_id + 1 + offset


def filter_above_watermark(df: DataFrame, id_column: str, target: Table) -> DataFrame:
    """Return the rows above the high watermark of `target`, or all rows if it has none."""
    watermark = target.note(HIGH_WATERMARK)
    return df if watermark is None else df.filter(f"{id_column} > {watermark}L")


def advance_watermark(target: Table, source_id: int) -> TableProperties:
    """Return the table properties that advance the watermark of `target` to `source_id`. It never decreases."""
    current_watermark = target.note(HIGH_WATERMARK)
    return {
        HIGH_WATERMARK: (
            source_id
            if current_watermark is None
            else max(current_watermark, source_id)
        )
    }


def last_id(table: Table, id_column: str) -> int:
    """Return the highest id ever assigned in the table."""
    stored_id = table.note(LAST_ID)
    if stored_id is not None or not table.has_data():
        return stored_id or 0
    return aggregate(table.read(), id=f"greatest(max({id_column}), 0)").first().id


def build_table_reset(table: Table, id_column: str) -> TableChange:
    """Build a change that truncates the table and clears its watermark to force a full reload. Ids aren't reused."""
    return table.clearing({LAST_ID: last_id(table, id_column), HIGH_WATERMARK: None})
