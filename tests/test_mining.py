"""Tests for model holdout accuracy, reproducibility and round trips, plus brute-force checks of clustering."""

import json

import numpy as np
import pytest

from skyledger.mining import check_sql, clusters
from tests.support import (
    query_duckdb,
    assert_same_rows,
    column,
    fact_row,
    small_dimensions,
    write_tables,
)


def standardise_points(features_pdf):
    points = features_pdf[list(clusters.BEHAVIOUR_FEATURES)].to_numpy(float)
    return (points - points.mean(axis=0)) / points.std(axis=0)


def squared_distances(left, right):
    return ((left[:, None] - right) ** 2).sum(axis=2)


def converged_inertia(points, labels):
    assert sorted(set(labels)) == list(range(labels.max() + 1))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    centroid_distances = squared_distances(points, centroids)
    assert (centroid_distances.argmin(axis=1) == labels).all()
    return centroid_distances.min(axis=1).sum()


def silhouette(points, labels):
    scores = []
    for distances, point_label in zip(squared_distances(points, points), labels):
        peer_count = (labels == point_label).sum() - 1
        intra_distance = distances[labels == point_label].sum() / max(peer_count, 1)
        inter_distance = min(
            distances[labels == label].mean() for label in set(labels) - {point_label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(inter_distance, intra_distance)
            if peer_count
            else 0
        )
    return np.mean(scores)


def test_route_clustering_converges_and_selects_k_by_silhouette(spark, sample_dir):
    routes = (
        clusters.route_clusters(spark, sample_dir).toPandas().sort_values("route_code")
    )
    candidates = (
        clusters.cluster_count_selection(spark, sample_dir)
        .toPandas()
        .sort_values("route_code")
    )
    assert sorted(set(candidates.k)) == list(range(2, 9))
    for _, clustering in candidates.groupby("k"):
        labels = clustering.cluster_id.to_numpy()
        assert clustering.inertia.to_numpy() == pytest.approx(
            converged_inertia(standardise_points(routes), labels)
        )
        assert clustering.silhouette.to_numpy() == pytest.approx(
            silhouette(standardise_points(routes), labels)
        )
    assert set(candidates.silhouette[candidates.is_chosen]) == {
        candidates.silhouette.max()
    }
    assert list(candidates.cluster_id[candidates.is_chosen]) == list(routes.cluster_id)


def test_airport_clusters_reduce_inertia_and_match_reference_features(
    spark, sample_dir
):
    airports = clusters.airport_clusters(spark, sample_dir)
    assert_same_rows(
        airports.drop("cluster_id"),
        query_duckdb(sample_dir, check_sql.AIRPORT_BEHAVIOUR_QUERY),
    )
    airports_pdf = airports.toPandas()
    points = standardise_points(airports_pdf)
    assert (
        converged_inertia(points, airports_pdf.cluster_id.to_numpy())
        <= 0.95 * (points**2).sum()
    )


def test_cluster_count_is_below_route_count_on_edge_case_data(spark, awkward_dir):
    routes = clusters.route_clusters(spark, awkward_dir)
    assert_same_rows(
        routes.drop("cluster_id"),
        query_duckdb(awkward_dir, check_sql.ROUTE_BEHAVIOUR_QUERY),
    )
    assert 2 <= len(set(column(routes, "cluster_id"))) < routes.count()


def test_too_few_points_form_a_single_cluster(spark, tmp_path, empty_dir):
    data_dir = write_tables(
        tmp_path, fact_flight=[fact_row(key) for key in range(20)], **small_dimensions()
    )
    [route] = clusters.route_clusters(spark, data_dir).collect()
    assert tuple(route) == ("AAA-BBB", 20, 0.0, 0.0, 0.0, 0.0, 0)
    assert clusters.cluster_count_selection(spark, data_dir).count() == 0
    assert clusters.airport_clusters(spark, empty_dir).count() == 0
