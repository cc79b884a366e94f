"""The command line: `python -m skyledger --help`. Every command exits with 0 on success and 1 otherwise."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from inspect import signature
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics.cubes import build_cube_index, load_cubes
from skyledger.analytics.dashboard import PAGES, serve_dashboard
from skyledger.analytics.selection import Slice
from skyledger.catalog import Query, find_queries
from skyledger.etl.dimensions import upsert_dimensions
from skyledger.etl.facts import release_held_flights
from skyledger.etl.raw_files import assemble_yearly_files, validate_files
from skyledger.etl.snapshot_star import snapshot_as_star
from skyledger.etl.validation import inspect_star
from skyledger.plans.full_refresh import (
    LAST_STAGES,
    read_quality_history,
    run_full_refresh,
)
from skyledger.plans.incremental import (
    STAGES,
    run_continuously,
    run_correction,
    run_incremental,
)
from skyledger.plans.settings import Settings
from skyledger.reports.adhoc import guarded_select
from skyledger.reports.batch import STANDARD_REPORTS_DIR, run_reports
from skyledger.session import build_session
from skyledger.sources.run_log import RunLog, read_run_history
from skyledger.sources.star import Star
from skyledger.sources.tables import Warehouse

log = logging.getLogger(__name__)


def _load_settings(options: argparse.Namespace) -> Settings:
    return Settings.load(
        options.config,
        landing_dir=options.landing,
        target_dir=options.target,
        report_dir=options.reports,
        max_rows_per_file=getattr(options, "limit", None),
    )


def _load_star(spark: SparkSession, options: argparse.Namespace) -> Star:
    return (
        snapshot_as_star(Warehouse(spark, options.data))
        if options.snapshot
        else Star.at(spark, options.data)
    )


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _print_stages(run: RunLog) -> None:
    for record in run.records:
        print(
            f"{record.stage}: {record.status}, {record.inserted_rows} rows written, {record.rejected_rows} rejected"
        )


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load new deliveries through bronze and silver into the star, then validate it and run the reports."""
    stages = list(STAGES) if options.stage == "all" else [options.stage]
    wanted = [
        stage for stage in stages if not (stage == "reports" and options.skip_reports)
    ]
    result = run_incremental(spark, _load_settings(options), wanted, options.force)
    _print_stages(result.log)
    return result.exit_code


def correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load corrected deliveries in place of their earlier rows in bronze, silver and the fact."""
    _print_stages(run_correction(spark, _load_settings(options), options.files))


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the snapshot tables from all deliveries."""
    print(
        json.dumps(
            run_full_refresh(spark, _load_settings(options), options.stage), indent=2
        )
    )


def history(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the quality reports of all refreshes side by side."""
    _write_or_show(
        read_quality_history(Warehouse(spark, options.data, options.reports)), options
    )


def release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the flights that the fact stream held back into the fact, as far as their dimensions exist."""
    warehouse = Warehouse(spark, options.data)
    if options.add_members:
        upsert_dimensions(warehouse, warehouse.read("held_flights"))
    print(
        f"{release_held_flights(warehouse).count()} released, {warehouse.table('held_flights').row_count()} still held"
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry deliveries through bronze and silver into the star as they arrive."""
    run_continuously(spark, _load_settings(options), options.every).awaitTermination()


def check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate the delivered files and update the file catalog."""
    settings = _load_settings(options)
    profiles = validate_files(settings.warehouse(spark), settings.landing_dir)
    _write_or_show(profiles, options)
    return int(not profiles.filter("validation_status = 'FAILED'").isEmpty())


def assemble(spark: SparkSession, options: argparse.Namespace) -> int:
    """Join monthly deliveries into one file per year and update the year catalog."""
    settings = _load_settings(options)
    warehouse = settings.warehouse(spark)
    years = settings.years or None
    for file in assemble_yearly_files(
        warehouse, settings.landing_dir, options.folder, years, options.overwrite
    ):
        print(f"{file.path}: {file.size} bytes")
    return int(warehouse.read_report("year_catalog")["overall_status"] != "SUCCESS")


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge each table's small appends, and list the folders that no table uses any more."""
    warehouse = Warehouse(spark, options.data)
    for table in map(warehouse.table, warehouse.table_names()):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save every table as a new table of a database in Spark's catalog."""
    warehouse = Warehouse(spark, options.data)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": options.database}
    )
    for name in warehouse.table_names():
        warehouse.table(name).export(f"{options.database}.{name}", options.format)


def inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the size and first keys of every star table, and the run log newest first."""
    _write_or_show(
        inspect_star(_load_star(spark, options), Warehouse.scratch(spark)), options
    )
    read_run_history(Warehouse(spark, options.data)).drop("source_files").show(
        options.rows
    )


def cubes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the dashboard's cubes if one is missing, and list their members."""
    stored = load_cubes(
        Warehouse(spark, options.target or options.data),
        _load_star(spark, options),
        options.force,
    )
    _write_or_show(build_cube_index(stored), options)


def dashboard(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show a page of the dashboard from the stored cubes, also if a forced refresh fails."""
    served = serve_dashboard(
        Warehouse(spark, options.target or options.data),
        _load_star(spark, options),
        options.force,
    )
    for name, rows in served.page(options.page).items():
        print(f"{name} ({'fresh' if served.is_fresh else 'stored'})")
        rows.show(options.rows, truncate=False)
    return int(served.error is not None)


def reports(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a folder of SQL reports, by default the ten standard ones, and store their rows."""
    outcomes = run_reports(
        _load_star(spark, options),
        Warehouse(spark, options.target or options.data),
        options.folder,
    )
    for outcome in outcomes:
        print(f"{outcome.report_name}: {outcome.status}, {outcome.row_count or 0} rows")
    return int(any(outcome.status == "FAILED" for outcome in outcomes))


def select(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one read-only SELECT over the star."""
    _write_or_show(
        guarded_select(_load_star(spark, options), options.statement), options
    )


def _build_query_kwargs(function: Query, options: argparse.Namespace) -> dict[str, Any]:
    """A query's parameters from the slicers and from `--set`, whose values are JSON unless the parameter is text."""
    accepted = dict(list(signature(function).parameters.items())[2:])
    given = dict(setting.partition("=")[::2] for setting in options.set)
    chosen = {
        slicer.name: values
        for slicer in fields(Slice)
        if (values := getattr(options, slicer.name))
    }
    if unknown := [
        name for name in [*given, *["selection"] * bool(chosen)] if name not in accepted
    ]:
        raise ValueError(
            f"{function.__name__} takes no {' or '.join(unknown)}; it takes: {', '.join(accepted) or 'nothing'}"
        )
    values = {
        name: text if accepted[name].annotation.startswith("str") else json.loads(text)
        for name, text in given.items()
    }
    return values | ({"selection": Slice(**chosen)} if chosen else {})


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query by name, over all flights or a selection of them. The `list` command shows the queries."""
    function = find_queries()[options.name]
    _write_or_show(
        function(spark, options.data, **_build_query_kwargs(function, options)), options
    )


def _parser() -> argparse.ArgumentParser:
    run = argparse.ArgumentParser(add_help=False)
    run.add_argument(
        "--config", help="a TOML file of settings, which the other options override"
    )
    run.add_argument("--landing", help="the folder of delivered CSV files")
    run.add_argument("--target", help="the warehouse folder")
    run.add_argument(
        "--reports", help="the folder for JSON reports (default: inside the warehouse)"
    )
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument(
        "--data",
        required=True,
        help="a warehouse, or a folder of <table>.parquet exports",
    )
    star = argparse.ArgumentParser(add_help=False, parents=[data])
    star.add_argument(
        "--snapshot", action="store_true", help="read the star that `refresh` built"
    )
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--target", help="the warehouse in which to store the results (default: --data)"
    )
    show = argparse.ArgumentParser(add_help=False)
    show.add_argument("--rows", type=int, default=50, help="how many rows to print")
    show.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(
        prog="skyledger", description="An on-time flight warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the ready-made queries.")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        return added

    loading = command(load, run)
    loading.add_argument("--stage", choices=["all", *STAGES], default="all")
    loading.add_argument(
        "--force",
        action="store_true",
        help="make each stage redo its layer from the one below",
    )
    loading.add_argument(
        "--limit",
        type=int,
        help="read only so many lines of each file, for a trial run",
    )
    loading.add_argument("--skip-reports", action="store_true")
    command(correct, run).add_argument(
        "files", nargs="+", help="the names of the files in the landing folder"
    )
    command(refresh, run).add_argument(
        "--stage", choices=LAST_STAGES, default="gold", help="the last stage to run"
    )
    command(history, data, show).add_argument(
        "--reports", help="the folder of JSON reports, if not the warehouse's"
    )
    command(release, data).add_argument(
        "--add-members", action="store_true", help="first add what the dimensions lack"
    )
    command(watch, run).add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )
    command(check, run, show)
    assembling = command(assemble, run)
    assembling.add_argument("folder", help="where to write the yearly files")
    assembling.add_argument(
        "--overwrite", action="store_true", help="replace yearly files that exist"
    )
    command(compact, data)
    exporting = command(export, data)
    exporting.add_argument("database")
    exporting.add_argument(
        "--format", default="parquet", help="any table format that the cluster has"
    )
    command(inspect, star, show)
    command(cubes, star, store, show).add_argument(
        "--force", action="store_true", help="rebuild even if all exist"
    )
    serving = command(dashboard, star, store)
    serving.add_argument("page", choices=PAGES)
    serving.add_argument("--force", action="store_true", help="refresh the cubes first")
    serving.add_argument(
        "--rows", type=int, default=50, help="how many rows of each cube to print"
    )
    command(reports, star, store).add_argument(
        "--folder", type=Path, default=STANDARD_REPORTS_DIR
    )
    command(select, star, show).add_argument("statement")
    asking = command(query, data, show)
    asking.add_argument("name", choices=find_queries(), metavar="name")
    asking.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    slicers = asking.add_argument_group(
        "selection", "A flight must match one value of each option that is given."
    )
    for slicer in fields(Slice):
        slicers.add_argument(
            f"--{slicer.name.replace('_', '-')}",
            nargs="+",
            type=int if "int" in slicer.type else str,
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(arguments)
    if options.command == "list":
        for name, function in find_queries().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return options.action(build_session(), options) or 0
    except Exception:
        log.exception("%s failed", options.command)
        return 1
