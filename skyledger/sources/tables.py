"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial data to readers and loses the table if the job fails. Instead,
each write goes to a new folder and becomes visible only once a numbered file in `_commits` lists it. A commit file
describes every table in the warehouse, so commits can span tables, and only one writer can create it.
Nothing is ever deleted.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger.operators.frames import observe_metrics
from skyledger.schemas import PARTITIONINGS, TABLE_SCHEMAS
from skyledger.session import parse_schema, run_concurrently, create_local_df
from skyledger.sources import storage

TableProperties = Mapping[str, Any]

# Data folders below this size are candidates for compaction.
SMALL_FOLDER_BYTES = 256 << 20

_EMPTY_TABLE_STATE = {"version": 0, "folders": [], "notes": {}, "rows": 0}


class CommitConflictError(RuntimeError):
    """Another job modified a table after this job read it. Nothing was committed, so it is safe to rerun the job."""


@dataclass(frozen=True)
class DataFolder:
    """A folder of Parquet files. `path` is relative to the table, or an external location if `borrowed` is set.

    `export` marks data written by another tool, which may have any layout.
    """

    path: str
    borrowed: bool = False
    export: bool = False


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed. `rows` reads the staged files."""

    folder: DataFolder
    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class TableChange:
    """A pending change to one table. `folders` replace its data folders, or are added to them if `appends` is set."""

    table: Table
    folders: Sequence[DataFolder]
    schema: StructType
    row_count: int | None
    notes: TableProperties = field(default_factory=dict)
    appends: bool = False

    def applied_to(self, state: Mapping[str, Any]) -> dict[str, Any]:
        """Return the new table state. Any change but a blind append conflicts if the version read is stale."""
        is_current = self.table.seen["version"] == state["version"]
        if not is_current and (self.notes or not self.appends):
            raise CommitConflictError(f"{self.table.path} was changed by another job")
        folders = list(map(asdict, self.folders))
        row_count = self.row_count
        if self.appends:
            folders[:0] = state["folders"]
            previous_count = (self.table.seen if is_current else state)["rows"]
            row_count = None if previous_count is None else previous_count + row_count
        schema = {} if self.table.ddl else {"schema": self.schema.jsonValue()}
        return {
            "version": state["version"] + 1,
            "folders": folders,
            "notes": {**state["notes"], **self.notes},
            "rows": row_count,
            **schema,
        }


class Table:
    """A per-job table handle. Writes are cast to the declared schema, if any, and fail on NOT NULL violations.

    Table properties (`notes`) are small values, such as load offsets, committed atomically with the data.
    A commit raises CommitConflictError if another writer has modified the table since this handle first read it.
    Blind appends, which set no properties and replace no rows, never conflict.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.path = f"{warehouse.root}/{name}"
        self.ddl = TABLE_SCHEMAS.get(name)
        self._partitioning = PARTITIONINGS.get(name)
        self._seen: Mapping[str, Any] | None = None

    @property
    def seen(self) -> Mapping[str, Any]:
        """The table state as of this handle's first read or most recent commit."""
        return self._seen or self._state()

    def exists(self) -> bool:
        return self._state()["version"] > 0

    def has_data(self) -> bool:
        return bool(self.folders())

    def note(self, name: str) -> Any:
        return self._state()["notes"].get(name)

    def folders(self) -> list[DataFolder]:
        entries = self._state()["folders"]
        if any(folder.get("replaced_files") for folder in entries):
            raise ValueError(
                f"{self.path} still holds replaced rows; overwrite it with the version that wrote it"
            )
        return [
            DataFolder(folder["path"], folder["borrowed"], folder["export"])
            for folder in entries
        ]

    def address(self, folder: DataFolder) -> str:
        return folder.path if folder.borrowed else f"{self.path}/{folder.path}"

    def row_count(self) -> int:
        """Return the row count from commit metadata. If unknown, count the rows for the next commit to record."""
        state = self._state()
        if state["version"] != self.seen["version"]:
            return self.read().count() if state["rows"] is None else state["rows"]
        if self.seen["rows"] is None:
            self._seen = {**state, "rows": self.read().count()}
        return self.seen["rows"]

    def read(
        self, folders: Sequence[DataFolder] | None = None, with_partition: bool = False
    ) -> DataFrame:
        """Read the current table, or only `folders`. An unwritten table with a declared schema reads as empty."""
        if folders := folders or self.folders():
            return self._scan(folders, self._schema(), with_partition)
        if self.ddl is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return create_local_df(self.spark, [], self.ddl)

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write and count the rows in one pass, without committing. Multiple tables can be staged concurrently.

        Partitioned tables are rebalanced to produce a few large files per partition while splitting skewed ones.
        """
        return self._write(
            df.selectExpr(*map(_cast_to_declared_type, self._schema()))
            if self.ddl
            else df
        )

    def _write(self, df: DataFrame) -> StagedWrite:
        schema = df.schema
        partitioning = self._partitioning
        folder = DataFolder(f"write={storage.unique_name('data')}")
        if partitioning:
            df = df.withColumn(
                partitioning.column, F.expr(partitioning.expression)
            ).hint("rebalance", partitioning.column)
            df, observation = observe_metrics(df, rows="count(1)")
            df.sortWithinPartitions(
                partitioning.column, partitioning.order
            ).write.parquet(self.address(folder), partitionBy=partitioning.column)
        else:
            df, observation = observe_metrics(df, rows="count(1)")
            df.write.parquet(self.address(folder))
        return StagedWrite(
            folder, self._scan([folder], schema), observation.get["rows"]
        )

    def overwriting(
        self, staged: StagedWrite, properties: TableProperties | None = None
    ) -> TableChange:
        return TableChange(
            self,
            [staged.folder],
            staged.rows.schema,
            staged.row_count,
            properties or {},
        )

    def appending(
        self,
        staged: StagedWrite,
        properties: TableProperties | None = None,
        replacing: Sequence[str] = (),
    ) -> TableChange:
        """Build a change that appends `staged` and deletes existing rows whose source_file is in `replacing`."""
        change = self.overwriting(staged, properties)
        if not replacing:
            return replace(change, appends=True)
        folders, remaining_count = self._rewritten_without(replacing)
        row_count = (
            None if remaining_count is None else remaining_count + staged.row_count
        )
        return replace(change, folders=[*folders, staged.folder], row_count=row_count)

    def clearing(self, properties: TableProperties | None = None) -> TableChange:
        return TableChange(self, [], self._schema(), 0, properties or {})

    def withdrawing(self, source_files: Sequence[str]) -> TableChange:
        """Build a change that deletes the rows loaded from `source_files`."""
        folders, remaining_count = self._rewritten_without(source_files)
        return TableChange(self, folders, self._schema(), remaining_count)

    def borrowing(self, source: Table) -> TableChange:
        """Build a change that shallow-clones `source` with its properties, or its export if the table is missing."""
        if not source.exists():
            return TableChange(
                self,
                [DataFolder(f"{source.path}.parquet", borrowed=True, export=True)],
                self._schema(),
                None,
            )
        folders = [
            replace(folder, path=source.address(folder), borrowed=True)
            for folder in source.folders()
        ]
        return TableChange(
            self, folders, source._schema(), source.seen["rows"], source.seen["notes"]
        )

    def overwrite(
        self, df: DataFrame, properties: TableProperties | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        self._state()
        self.warehouse.commit(self.overwriting(staged := self.stage(df), properties))
        return staged.rows

    def append(
        self,
        df: DataFrame,
        properties: TableProperties | None = None,
        replacing: Sequence[str] = (),
    ) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        self._state()
        self.warehouse.commit(
            self.appending(staged := self.stage(df), properties, replacing)
        )
        return staged.rows

    def compact(self, small_bytes: int = SMALL_FOLDER_BYTES) -> int:
        """Compact small data folders, such as streaming appends, into one. Return the number of folders merged."""
        large, small = [], []
        for folder in self.folders():
            (
                small
                if storage.total_bytes(self.spark, self.address(folder)) < small_bytes
                else large
            ).append(folder)
        if len(small) < 2:
            return 0
        df = self.read(small)
        compacted = self.stage(df if self._partitioning else df.hint("rebalance"))
        self.warehouse.commit(
            TableChange(
                self,
                [*large, compacted.folder],
                compacted.rows.schema,
                self.seen["rows"],
            )
        )
        return len(small)

    def export(self, catalog_table: str, table_format: str = "parquet") -> None:
        """Save the data as a new Spark catalog table for other tools, including the declared column comments."""
        df = self.read()
        commented_columns = (
            df[column.name].alias(column.name, metadata=column.metadata)
            for column in self._schema()
        )
        df.select(*commented_columns).write.saveAsTable(
            catalog_table, format=table_format
        )

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. They can be deleted once no job or clone reads them."""
        active_paths = {folder.path for folder in self.folders()}
        return [
            entry.path
            for entry in storage.list_folder(self.spark, self.path)
            if entry.name not in active_paths
        ]

    def _rewritten_without(
        self, source_files: Sequence[str]
    ) -> tuple[list[DataFolder], int | None]:
        """Return the folders and row count excluding rows from `source_files`. Only affected folders are rewritten."""

        def rewrite_folder(folder: DataFolder) -> tuple[DataFolder, int]:
            df = self.read([folder])
            deleted_count = df.filter(is_from_source_files(source_files)).count()
            return (
                self._write(exclude_source_files(df, source_files)).folder
                if deleted_count
                else folder
            ), deleted_count

        results = run_concurrently(
            self.spark, (partial(rewrite_folder, folder) for folder in self.folders())
        )
        previous_count = self.seen["rows"]
        total_deleted = sum(deleted_count for _, deleted_count in results)
        return [folder for folder, _ in results], (
            None if previous_count is None else previous_count - total_deleted
        )

    def _scan(
        self,
        folders: Sequence[DataFolder],
        schema: StructType,
        with_partition: bool = False,
    ) -> DataFrame:
        """Read `folders` with one scan per source table, treating each write as a partition of the table's folder.

        Exports come last because Spark inspects the first branch of a union when considering partition pruning.
        """
        scans = defaultdict(list)
        for folder in sorted(
            folders, key=lambda folder: (folder.export, folder.borrowed)
        ):
            root = (
                self.address(folder)
                if folder.export
                else self.address(folder).rpartition("/")[0]
            )
            scans[root, folder.export].append(storage.escape_glob(self.address(folder)))
        dfs = []
        for (root, is_export), paths in scans.items():
            # basePath adds the folder name as a partition column, and dropping it copies every field of a wide row.
            options = {} if is_export or len(paths) == 1 else {"basePath": root}
            df = self.spark.read.load(paths, "parquet", schema, **options)
            columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
            if with_partition and (partitioning := self._partitioning):
                expr = (
                    partitioning.expression
                    if is_export or partitioning.column not in df.columns
                    else partitioning.column
                )
                columns.append(f"bigint({expr}) AS {partitioning.column}")
            dfs.append(df.selectExpr(*columns))
        return reduce(DataFrame.union, dfs)

    def _state(self) -> Mapping[str, Any]:
        state = self.warehouse._latest()[1].get(self.name, _EMPTY_TABLE_STATE)
        if self._seen is None:
            self._seen = state
        return state

    def _schema(self) -> StructType:
        return (
            parse_schema(self.ddl)
            if self.ddl
            else StructType.fromJson(self._state()["schema"])
        )


def is_from_source_files(source_files: Sequence[str]) -> Column:
    return F.coalesce(F.col("source_file").isin(*source_files), F.lit(False))


def exclude_source_files(df: DataFrame, source_files: Sequence[str]) -> DataFrame:
    """Filter out rows from `source_files`, keeping rows with a null source_file."""
    return df.filter(~is_from_source_files(source_files)) if source_files else df


def _cast_to_declared_type(column: StructField) -> str:
    expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
    if not column.nullable:
        expr = f"coalesce({expr}, raise_error('{column.name} must not be null'))"
    return f"{expr} AS {column.name}"


class Warehouse:
    """A collection of tables under one root folder, with a folder of related JSON reports."""

    def __init__(self, spark: SparkSession, root: str, report_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.report_dir = report_dir or f"{self.root}/reports"
        self._known: tuple[int, dict[str, Any]] | None = None
        self._is_pinned = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, storage.new_work_path(spark, "warehouse"))

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
        """Shallow-clone the named tables or exports from `data_dir` into a new warehouse. No data is copied."""
        source = cls(spark, data_dir).as_of_now()
        target = cls.scratch(spark)
        target.commit(
            *(target.table(name).borrowing(source.table(name)) for name in names)
        )
        return target

    def as_of_now(self) -> Warehouse:
        """Return a read-only snapshot for consistent reads across tables. Later commits are not visible."""
        snapshot = copy(self)
        snapshot._known, snapshot._is_pinned = self._latest(), True
        return snapshot

    def table(self, name: str) -> Table:
        return Table(self, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_table_or_export(
        self, name: str, with_partition: bool = False
    ) -> DataFrame:
        """Read the table if it exists, or otherwise the `<name>.parquet` export in the same folder."""
        table = self.table(name)
        if table.exists():
            return table.read(with_partition=with_partition)
        return self.spark.read.schema(table.ddl).parquet(
            storage.escape_glob(f"{table.path}.parquet")
        )

    def table_names(self) -> list[str]:
        return sorted(self._latest()[1])

    def create_absent(self, *names: str) -> None:
        self.commit(
            *(
                table.clearing()
                for table in map(self.table, names)
                if not table.exists()
            )
        )

    def commit(self, *changes: TableChange) -> None:
        """Commit all changes atomically. If two jobs commit concurrently, one succeeds and the other retries."""
        if self._is_pinned:
            raise ValueError("A warehouse as of some moment can only be read")
        while changes:
            version, states = self._latest()
            new_states = {
                change.table.name: change.applied_to(
                    states.get(change.table.name, _EMPTY_TABLE_STATE)
                )
                for change in changes
            }
            if storage.write_text_if_absent(
                self.spark,
                self._commit_path(version + 1),
                content := json.dumps(states | new_states),
            ):
                self._known = version + 1, json.loads(content)
                for change in changes:
                    change.table._seen = new_states[change.table.name]
                return

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        snapshot = self.as_of_now()
        for name in snapshot.table_names():
            snapshot.read(name).createOrReplaceTempView(f"`{name}`")

    def write_report(
        self, name: str, content: Mapping[str, Any], keep_earlier: bool = False
    ) -> None:
        """Overwrite the report, or add a timestamped version to its history folder if `keep_earlier` is set."""
        now = datetime.now(timezone.utc)
        version_suffix = (
            f"/{storage.unique_name(f'{now:%Y%m%dT%H%M%S%f}')}" if keep_earlier else ""
        )
        storage.write_json(
            self.spark,
            f"{self.report_dir}/{name}{version_suffix}.json",
            {"generated_at": now.isoformat(), **content},
        )

    def read_report(self, name: str) -> dict[str, Any] | None:
        """Return the latest version of the report, or None if it does not exist."""
        versions = storage.list_folder(self.spark, f"{self.report_dir}/{name}")
        return storage.read_json(
            self.spark,
            versions[-1].path if versions else f"{self.report_dir}/{name}.json",
        )

    def report_history(self, name: str) -> list[dict[str, Any]]:
        """Return all retained versions of the report, oldest first."""
        return [
            storage.read_json(self.spark, entry.path)
            for entry in storage.list_folder(self.spark, f"{self.report_dir}/{name}")
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest commit version and the state of each table at that version."""
        cached = self._known
        if (
            cached is None
            or not self._is_pinned
            and storage.exists(self.spark, self._commit_path(cached[0] + 1))
        ):
            version = storage.get_max_file_number(
                self.spark, f"{self.root}/_commits", ".json"
            )
            self._known = cached = version, (
                storage.read_json(self.spark, self._commit_path(version))
                if version
                else {}
            )
        return cached


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, which is either a warehouse or a folder of `<name>.parquet` exports."""
    return Warehouse(spark, data_dir).read_table_or_export(name)
