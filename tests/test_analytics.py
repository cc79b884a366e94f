"""Tests for dashboard query parameters, slices, sampling, approximate counts and stored cubes."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.airlines import airline_scorecard
from skyledger.analytics.cubes import CUBES, FLAT_TABLE, load_cubes
from skyledger.analytics.distributions import estimate_distinct_counts
from skyledger.analytics.explorer import (
    airline_month_pivot,
    compute_breakdown,
    drill_through,
    flights_flat,
    roll_up,
)
from skyledger.analytics.patterns import (
    PLAUSIBLE_DELAY_FILTER,
    delay_scatter_sample,
    fit_delay_regression,
    sample_scatter_points,
)
from skyledger.analytics.selection import Slice
from skyledger.analytics.slicing import filtered_kpis
from skyledger.sources.star import DIMENSION_ROLES, Star, read_flights
from skyledger.sources.storage import materialize
from skyledger.sources.tables import read_table
from tests.support import assert_same_rows, column, fact_row, create_table_df


def test_slice_row_count_matches_saved_request_total(spark, awkward_dir):
    flights = materialize(read_flights(spark, awkward_dir, *DIMENSION_ROLES), "flat")
    totals = dict(
        filtered_kpis(spark, awkward_dir)
        .select("request_id", "total_flights")
        .collect()
    )
    for request in read_table(spark, awkward_dir, "filter_requests").head(20):
        assert (
            Slice.from_request(request.asDict()).apply(flights).count()
            == totals[request.request_id]
        )


def test_list_filter_takes_precedence_over_scalar_filter():
    request = {
        "years": [2025],
        "year": 2024,
        "airlines": [],
        "airline": "ZZ",
        "month": 0,
    }
    assert Slice.from_request(request) == Slice(
        years=(2025,), airlines=("ZZ",), months=(0,)
    )


def test_rollup_and_breakdown_accept_sliced_flights(spark, awkward_dir):
    november_df = Slice(month_names=["November"]).apply(
        read_flights(spark, awkward_dir, "date")
    )
    [quarter] = roll_up(november_df, ["quarter"]).collect()
    assert (quarter.period_label, quarter.total_flights) == (
        "2024 Q4",
        november_df.count(),
    )
    by_year = compute_breakdown(november_df, "year").first()
    assert (by_year.year, by_year.arr_delay_rate) == (2024, quarter.delay_rate)


def test_scorecard_supports_custom_rank_metric_and_sort_order(spark, awkward_dir):
    scorecard = airline_scorecard(
        spark, awkward_dir, rank_by="cancel_rate", descending=False
    ).orderBy("rank_no")
    assert [row.cancel_rate for row in scorecard.collect()] == column(
        scorecard, "cancel_rate"
    )


def test_pivot_supports_custom_dimensions(spark, awkward_dir):
    by_weekday = airline_month_pivot(spark, awkward_dir, "route_code", "day_name")
    assert by_weekday.columns[:3] == ["route_code", "monday", "tuesday"]
    by_year = airline_month_pivot(spark, awkward_dir, "departure_hour", "year")
    assert by_year.columns == ["departure_hour", "2024", "2025"]


def test_drill_through_by_airline_and_route(spark, awkward_dir):
    flights_flat(spark, awkward_dir)
    matching_df = spark.table("flights_flat").filter(
        "reporting_airline = '07' AND route_code = 'BBB-AAA'"
    )
    records = drill_through(
        spark, awkward_dir, airline="07", route="BBB-AAA", only_delayed=False, limit=7
    )
    assert column(records, "flight_key") == column(matching_df, "flight_key")[:7]


@pytest.mark.parametrize(
    ("delays", "expected"),
    [
        ([(1.0, 2.0)], (1, 0.0, None, None, None)),
        ([(0.1, 2.0), (0.1, 5.0), (0.1, 6.0)], (3, None, None, None, None)),
        ([(1.0, 4.0), (3.0, 4.0)], (2, None, 0.0, 4.0, None)),
    ],
)
def test_delay_regression_handles_zero_variance(spark, delays, expected):
    facts = [
        fact_row(key, departure_delay_minutes=x, arrival_delay_minutes=y)
        for key, (x, y) in enumerate(delays)
    ]
    assert (
        tuple(
            fit_delay_regression(create_table_df(spark, "fact_flight", facts)).first()
        )
        == expected
    )


def test_scatter_sample_is_uniform_and_independent_of_row_order(spark, sample_dir):
    sample = delay_scatter_sample(spark, sample_dir)
    population = flights_flat(spark, sample_dir).filter(PLAUSIBLE_DELAY_FILTER)
    assert_same_rows(
        sample,
        sample_scatter_points(population.repartition(5, "tail_number")).select(
            *sample.columns
        ),
    )
    assert len(set(column(sample, "flight_key"))) == 1000
    for name in ("arrival_delay_minutes", "flight_key"):
        sampled, all_values = column(sample, name), column(population, name)
        cdf_diffs = (
            bisect_right(sampled, x) / 1000
            - bisect_right(all_values, x) / len(all_values)
            for x in all_values
        )
        assert max(map(abs, cdf_diffs)) < 0.07


def test_distinct_estimates_above_sketch_capacity_are_accurate_and_ignore_duplicates(
    spark,
):
    flights = spark.range(120_000).selectExpr(
        "'ZZ' AS reporting_airline",
        "2024 AS year",
        "int(id % 2 + 1) AS month",
        "string(id) AS tail_number",
        "id % 10 AS route_key",
        "CAST(NULL AS STRING) AS flight_number",
        "'08:00' AS scheduled_departure_time",
    )
    estimates = estimate_distinct_counts(flights.coalesce(1)).drop("flight_count")
    overall = estimates.filter("period_label = 'all'").first()
    assert (overall.aircraft, overall.routes, overall.services) == (
        pytest.approx(120_000, rel=0.05),
        10,
        0,
    )
    assert_same_rows(
        estimate_distinct_counts(flights.union(flights).repartition(7)).drop(
            "flight_count"
        ),
        estimates,
    )


def test_cubes_are_reused_unless_forced_and_preserved_on_failed_refresh(
    spark, warehouse, awkward_dir
):
    star = Star.at(spark, awkward_dir)

    def with_fact(fact_df):
        return Star(lambda name: fact_df if name == "fact_flight" else star.table(name))

    def get_flight_counts(cubes):
        return cubes["kpis"].first().total_flights, cubes[FLAT_TABLE].count()

    small_star = with_fact(star.fact.limit(10))
    assert set(load_cubes(warehouse, star)) == {FLAT_TABLE, *CUBES}
    failing_star = with_fact(
        small_star.fact.withColumn(
            "distance_miles", F.raise_error("stopped for the test").cast("double")
        )
    )
    with pytest.raises(Exception, match="stopped for the test"):
        load_cubes(warehouse, failing_star, force=True)
    assert get_flight_counts(load_cubes(warehouse, small_star)) == (2600, 2600)
    assert get_flight_counts(load_cubes(warehouse, small_star, force=True)) == (10, 10)
