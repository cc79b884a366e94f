"""Audit log with one row for every stage that a job starts, whether it succeeds or fails."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import create_local_df
from skyledger.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass
class StageRecord:
    """Status and metrics of a pipeline stage. Each stage sets the counts that apply to it."""

    stage: str
    status: str = "SUCCESS"
    source_files: list[str] = field(default_factory=list)
    input_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    rejected_rows: int = 0
    duplicate_rows: int = 0
    stored_rows: int | None = None
    error_message: str | None = None
    duration_seconds: float = 0.0


class RunLog:
    """Audit log for a single pipeline run."""

    def __init__(self, warehouse: Warehouse):
        self.run_id = str(uuid.uuid4())
        self.records: list[StageRecord] = []
        self._table = warehouse.table("run_log")

    @contextmanager
    def stage(self, name: str) -> Iterator[StageRecord]:
        """Time the stage and append its log row on exit. Exceptions are recorded as FAILED and re-raised."""
        record = StageRecord(name)
        started_at = datetime.now(timezone.utc)
        try:
            yield record
        except BaseException as error:
            record.status, record.error_message = (
                "FAILED",
                f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            self._append(record, started_at)

    def rows(self) -> DataFrame:
        """Return the stored log rows for this run."""
        return self._table.read().filter(F.col("run_id") == self.run_id)

    def _append(self, record: StageRecord, started_at: datetime) -> None:
        ended_at = datetime.now(timezone.utc)
        record.duration_seconds = round((ended_at - started_at).total_seconds(), 3)
        self.records.append(record)
        row = {
            **asdict(record),
            "run_id": self.run_id,
            "started_at": started_at,
            "ended_at": ended_at,
        }
        try:
            self._table.append(
                create_local_df(self._table.spark, [row], self._table.ddl)
            )
        except Exception:
            log.warning(
                "Could not write the run log row of stage %s",
                record.stage,
                exc_info=True,
            )


def read_run_history(warehouse: Warehouse) -> DataFrame:
    """Return all logged stages, newest first."""
    return warehouse.read("run_log").orderBy(F.desc("started_at"))
