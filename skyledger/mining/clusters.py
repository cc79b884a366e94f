"""Cluster airports and routes by traffic and delay behaviour with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.mining.layout import SEED, in_fixed_order
from skyledger.operators.frames import aggregate, known, project
from skyledger.session import collect_totals, run_concurrently, create_local_df
from skyledger.sources.star import Star
from skyledger.sources.storage import materialize
from skyledger.sources.tables import Warehouse

BEHAVIOUR_FEATURES = {
    "total_flights": "count(1)",
    "cancel_rate": "avg(IF(cancelled = 1, 1, 0))",
    "delay_rate": "coalesce(avg(arrival_delay_flag), 0)",
    "avg_arrival_delay": "coalesce(avg(IF(cancelled = 0, arrival_delay_minutes, NULL)), 0)",
    "avg_departure_delay": "coalesce(avg(IF(cancelled = 0, departure_delay_minutes, NULL)), 0)",
}
CLUSTER_COUNTS = range(2, 9)

_MAX_INIT_ATTEMPTS = 20
_ELBOW_CURVE_SCHEMA = "k int, inertia double, silhouette double, is_chosen boolean"


@dataclass(frozen=True)
class KMeansFit:
    """A converged k-means model and its metrics. The prediction column is `cluster_<k>`."""

    k: int
    model: KMeansModel
    inertia: float
    silhouette: float


@dataclass(frozen=True)
class ClusteringResult:
    """The data points with their standardised `features`, and one k-means fit per candidate k."""

    points: DataFrame
    groupings: Sequence[KMeansFit]

    @property
    def chosen(self) -> KMeansFit | None:
        """The fit with the highest silhouette, with ties going to smaller k. None if too few points are distinct."""
        return max(
            self.groupings, key=lambda fit: (fit.silhouette, -fit.k), default=None
        )

    def curve(self) -> DataFrame:
        """Return the elbow and silhouette curve, with one row per k."""
        rows = (
            {**vars(fit), "is_chosen": fit is self.chosen} for fit in self.groupings
        )
        return create_local_df(self.points.sparkSession, rows, _ELBOW_CURVE_SCHEMA)

    def members(self) -> DataFrame:
        """Return every point with its `cluster_id` from the chosen fit."""
        if self.chosen is None:
            return project(self.points, "*", cluster_id="0").drop("features")
        predictions = self.chosen.model.transform(self.points).drop("features")
        return predictions.withColumnRenamed(f"cluster_{self.chosen.k}", "cluster_id")

    def all_assignments(self, key: str) -> DataFrame:
        """Return one cluster assignment per point and k, joined with the metrics for that k."""
        predictions = self.points
        for fit in self.groupings:
            predictions = fit.model.transform(predictions)
        map_entries = ", ".join(f"{fit.k}, cluster_{fit.k}" for fit in self.groupings)
        unpivoted = predictions.selectExpr(
            key,
            f"explode(CAST(map({map_entries}) AS MAP<INT, INT>)) AS (k, cluster_id)",
        )
        return unpivoted.join(self.curve(), "k")


def compute_behaviour_features(
    flights: DataFrame, key: str, min_flights: int
) -> DataFrame:
    """Compute the five behaviour features per `key`, dropping groups with too few flights to be meaningful."""
    return aggregate(known(flights, key), key, **BEHAVIOUR_FEATURES).filter(
        f"total_flights >= {min_flights}"
    )


def fit_clusters(
    features: DataFrame, key: str, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> ClusteringResult:
    """Standardise the features and fit k-means concurrently for each k below the number of distinct points."""
    features = materialize(features, "behaviour")
    stats = collect_totals(
        aggregate(
            features,
            size="count(1)",
            **{
                f"mean_{name}": f"coalesce(avg({name}), 0)"
                for name in BEHAVIOUR_FEATURES
            },
            **{
                f"spread_{name}": f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
                for name in BEHAVIOUR_FEATURES
            },
        ),
        aggregate(features.select(*BEHAVIOUR_FEATURES).distinct(), distinct="count(1)"),
    )
    z_score_exprs = (
        (
            f"({name} - {stats[f'mean_{name}']!r}D) / {stats[f'spread_{name}']!r}D"
            if stats[f"spread_{name}"]
            else "0D"
        )
        for name in BEHAVIOUR_FEATURES
    )
    points = features.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_score_exprs)})"))
    )
    with in_fixed_order(
        points.select(key, "features"), key, stats["size"]
    ) as ordered_points:
        fit_tasks = [
            partial(_fit_kmeans, ordered_points, k)
            for k in cluster_counts
            if k < stats["distinct"]
        ]
        return ClusteringResult(
            points, run_concurrently(features.sparkSession, fit_tasks)
        )


def _fit_kmeans(points: DataFrame, k: int) -> KMeansFit:
    """Fit k-means to convergence, retrying with the next seed if any cluster is empty."""
    prediction_col = f"cluster_{k}"
    for seed in range(SEED, SEED + _MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed, maxIter=500, tol=1e-9, predictionCol=prediction_col
        ).fit(points)
        summary = model.summary
        if all(summary.clusterSizes):
            silhouette = ClusteringEvaluator(predictionCol=prediction_col).evaluate(
                summary.predictions
            )
            return KMeansFit(k, model, summary.trainingCost, silhouette)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INIT_ATTEMPTS} starts with k = {k}"
    )


def write_clusters(
    warehouse: Warehouse, table_prefix: str, clustering: ClusteringResult
) -> DataFrame:
    """Write the assignments, cluster sizes and feature means, and the elbow curve. Return the stored assignments."""
    assignments = clustering.members()
    profiles = aggregate(
        assignments,
        "cluster_id",
        members="count(1)",
        **{name: f"avg({name})" for name in BEHAVIOUR_FEATURES},
    )
    outputs = {
        "clusters": assignments,
        "cluster_profiles": profiles,
        "cluster_curve": clustering.curve(),
    }
    write_tasks = [
        partial(warehouse.table(f"{table_prefix}_{suffix}").overwrite, df)
        for suffix, df in outputs.items()
    ]
    return run_concurrently(warehouse.spark, write_tasks)[0]


def _cluster_routes(spark: SparkSession, data_dir: str) -> ClusteringResult:
    return fit_clusters(
        compute_behaviour_features(
            Star.at(spark, data_dir).flights("route"), "route_code", min_flights=15
        ),
        "route_code",
    )


def airport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster origin airports with at least 20 flights by traffic and delay behaviour."""
    star = Star.at(spark, data_dir)
    departures = star.flights("origin").withColumnRenamed(
        "origin_airport_id", "airport_id"
    )
    airports = star.airport_codes().join(
        compute_behaviour_features(departures, "airport_id", min_flights=20),
        "airport_id",
    )
    return write_clusters(
        Warehouse.scratch(spark), "airport", fit_clusters(airports, "airport_id")
    )


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes with at least 15 flights by traffic and delay behaviour."""
    return write_clusters(
        Warehouse.scratch(spark), "route", _cluster_routes(spark, data_dir)
    )


def cluster_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route clusters for every k from 2 to 8, with the inertia and silhouette for selecting k."""
    clustering = _cluster_routes(spark, data_dir)
    Warehouse.scratch(spark).table("route_cluster_curve").overwrite(clustering.curve())
    return clustering.all_assignments("route_code")
