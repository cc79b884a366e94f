"""The standard SQL reports and a batch runner for folders of SQL report files."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import run_concurrently, create_local_df
from skyledger.sources.star import Star
from skyledger.sources.tables import Warehouse

log = logging.getLogger(__name__)

STANDARD_REPORTS_DIR = files(__package__) / "standard"
REPORT_YEARS = (2024, 2025)


@dataclass(frozen=True)
class ReportOutcome:
    report_name: str
    status: str
    row_count: int | None = None
    error: str | None = None


def list_report_files(folder: Traversable) -> list[tuple[str, Traversable]]:
    """Return (report name, SQL file) pairs sorted by file name. Report names omit the numeric prefix and extension."""
    scripts = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    reports = [(re.sub(r"^\d+_|\.sql$", "", file.name), file) for file in scripts]
    if len(dict(reports)) < len(reports):
        raise ValueError(f"Two reports in {folder} differ only in their number")
    return reports


def run_script(
    star: Star, script: Traversable, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Run a SQL file against the star schema, binding the `:years` array parameter if it is referenced."""
    query = script.read_text(encoding="utf-8")
    return star.sql(
        query, **({"years": F.array(*map(F.lit, years))} if ":years" in query else {})
    )


def run_reports(
    star: Star,
    output: Warehouse,
    folder: Traversable = STANDARD_REPORTS_DIR,
    years: Sequence[int] = REPORT_YEARS,
) -> list[ReportOutcome]:
    """Run the folder's reports in file name order and write each to `report_<name>`. A failure doesn't stop the rest.

    Each file is run before the next is read, so it may define a view for later ones. Only the writes run
    concurrently, which keeps the cluster utilized during the small final stages of each report.
    """

    def prepare_task(name: str, script: Traversable) -> Callable[[], ReportOutcome]:
        try:
            return partial(_write_report, output, name, run_script(star, script, years))
        except Exception as error:
            return partial(_failed_outcome, name, error)

    def iter_tasks() -> Iterator[Callable[[], ReportOutcome]]:
        with star.as_views(names=()):
            for name, script in list_report_files(folder):
                yield prepare_task(name, script)

    outcomes = run_concurrently(output.spark, iter_tasks(), at_once=16)
    output.write_report(
        "report_batch", {"reports": [asdict(outcome) for outcome in outcomes]}
    )
    return outcomes


def _write_report(output: Warehouse, name: str, rows: DataFrame) -> ReportOutcome:
    """Write a report table, counting rows during the write. Skip statements with no columns, such as CREATE VIEW."""
    if not rows.columns:
        return ReportOutcome(name, "SUCCESS", 0)
    table = output.table(f"report_{name}")
    try:
        table.overwrite(rows)
    except Exception as error:
        return _failed_outcome(name, error)
    return ReportOutcome(name, "SUCCESS", table.row_count())


def _failed_outcome(name: str, error: Exception) -> ReportOutcome:
    log.error("Report %s failed: %s", name, error)
    return ReportOutcome(name, "FAILED", error=str(error))


def _run_standard_report(
    name: str, spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    return run_script(
        Star.at(spark, data_dir),
        dict(list_report_files(STANDARD_REPORTS_DIR))[name],
        years,
    )


def report_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write the ten standard reports, and return the status and row count of each."""
    outcomes = run_reports(Star.at(spark, data_dir), Warehouse.scratch(spark))
    return create_local_df(
        spark,
        map(asdict, outcomes),
        "report_name string, status string, row_count bigint",
    )


def monthly_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and completed flights, average delays and the delay rate for each month."""
    return _run_standard_report("monthly_delay_summary", spark, data_dir)


def airline_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts by outcome, arrival delay rate and average arrival delay for each airline."""
    return _run_standard_report("airline_delay_rate", spark, data_dir)


def airport_delay_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure and arrival delay metrics for each airport."""
    return _run_standard_report("airport_delay_performance", spark, data_dir)


def top_routes_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 routes with the highest average arrival delay, among those with at least 10 flights."""
    return _run_standard_report("top_routes_by_delay", spark, data_dir)


def cancellation_diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's cancellation and diversion rates, with cancellation counts by reason."""
    return _run_standard_report("cancellation_diversion_rates", spark, data_dir)


def airline_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's delay minutes by cause and the share attributed to the carrier."""
    return _run_standard_report("airline_delay_causes", spark, data_dir)


def flights_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts and delay metrics by day of week and scheduled departure hour."""
    return _run_standard_report("flights_by_weekday_hour", spark, data_dir)


def airline_month_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight count, average delay and delay rate by year, quarter, month and airline."""
    return _run_standard_report("airline_month_drilldown", spark, data_dir)


def busiest_airline_routes(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the top 25 combinations of year, airline, origin and destination in `years` by flight count."""
    return _run_standard_report("busiest_airline_routes", spark, data_dir, years)


def delay_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels for cancelled, diverted (null arrival delay) and on-time flights to detect false on-time labels."""
    return _run_standard_report("delay_label_check", spark, data_dir)
