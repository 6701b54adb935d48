"""Tests for the outlier detectors, covering small hand-computed cases and the code paths for large inputs."""

import math
import random

import numpy as np
import pytest
from pyspark import TaskContext
from rowsieve.kernels import cell_tree, nearest
from rowsieve.operators import (
    centers,
    dbscan,
    kdistance,
    lof,
    neighbors,
    radius,
    refresh,
)
from rowsieve.operators.approx_neighbors import approx_knn_join
from rowsieve.operators.diagnosis import measure_zero_fill_effect
from rowsieve.plans import partitioning, point_index
from rowsieve.plans.shaping import create_small_df
from rowsieve.plans.storage import materialize_with_stats
from tests.support import geometry_model as geometry
from tests.support.harness import (
    assert_same_rows,
    large_input_plans,
    make_points_df,
    collect_rows,
)

SQUARE = dict(enumerate([[0, 0], [0, 1], [1, 0], [1, 1], [3, 1], [10, 10]]))
DUPLICATE_POINTS = dict(enumerate([[0, 0], [0, 0], [0, 0], [1, 0], [5, 0]]))


def column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def make_random_points(n, dimensions=2, seed=0):
    return dict(
        enumerate(np.random.default_rng(seed).uniform(0, 100, (n, dimensions)).tolist())
    )


def test_lof_scores_for_square_with_two_outliers(spark):
    square_df = make_points_df(spark, SQUARE)
    assert column(lof.lof_scores(square_df, 2), "lof") == pytest.approx(
        [1, 1, 1, 1, 2.118034, 8.880541]
    )
    assert column(
        lof.lof_outliers(square_df, 3, 2, include_self=True), "lof"
    ) == pytest.approx([1.745356, 6.253694])


def test_duplicate_points_have_infinite_density(spark):
    inf = math.inf
    duplicates_df = make_points_df(spark, DUPLICATE_POINTS)
    expected = [
        (0, 0, inf, 1),
        (1, 0, inf, 1),
        (2, 0, inf, 1),
        (3, 1, 1, inf),
        (4, 5, 2 / 9, inf),
    ]
    assert_same_rows(lof.lof_scores(duplicates_df, 2), expected)
    assert_same_rows(
        kdistance.distinct_kdistance_outliers(duplicates_df, 2)[0],
        [(0, 3, 25.0, 1), (3, 1, 1.0, 3), (4, 1, 25.0, 2)],
    )
    assert column(kdistance.distinct_kdistance_outliers(duplicates_df, 3)[1], "id") == [
        0
    ]


def test_dbscan_radius_is_inclusive(spark):
    square_df = make_points_df(spark, SQUARE)
    assert column(dbscan.dbscan(square_df, 2), "role") == ["core"] * 4 + [
        "border",
        "noise",
    ]
    assert column(dbscan.find_noise_points(square_df, 2), "id") == [5]
    assert column(dbscan.find_noise_points(square_df, 1.999), "id") == [4, 5]
    assert column(dbscan.find_noise_points(square_df, 0, min_samples=1), "id") == []


def test_ranked_radius_join_matches_knn_graph(spark):
    square_df = make_points_df(spark, SQUARE)
    ranked_df = neighbors.rank_neighbors(
        radius.radius_join(square_df, square_df, 99).where("id != neighbor_id"), 2
    )
    assert_same_rows(
        ranked_df.select("id", "neighbor_rank", "neighbor_id", "dist"),
        geometry.graph_to_edges(geometry.build_knn_graph(SQUARE, 2)),
    )


def make_labelled_df(spark, rows):
    rows_with_ids = [(id_, *row) for id_, row in enumerate(rows)]
    return create_small_df(
        spark,
        rows_with_ids,
        "id bigint, group_key int, features array<double>, labels array<string>",
    )


def test_approx_knn_tree_count_is_unchanged_for_10x_input(spark):
    def check_recall_and_count_trees(n):
        matrix = np.random.default_rng(0).normal(size=(n, 6))
        graph = approx_knn_join(
            make_points_df(spark, dict(enumerate(matrix.tolist()))), 10, cell_rows=400
        )
        sq_dists = dict(graph.rows.where("id < 300").select("id", "sq_dists").collect())
        limits = {
            id_: np.sort(((matrix - matrix[id_]) ** 2).sum(axis=1))[10] * (1 + 1e-9)
            for id_ in sq_dists
        }
        assert (
            np.mean([np.array(sq_dists[id_]) <= limits[id_] for id_ in sq_dists])
            >= 0.97
        )
        return graph.metrics["n_trees"]

    assert check_recall_and_count_trees(2000) == check_recall_and_count_trees(20_000)


def test_approx_lof_is_close_to_exact_and_plan_independent(spark):
    points = dict(
        enumerate(
            [[1.0] * 4] * 250
            + np.random.default_rng(0).standard_t(3, (600, 4)).tolist()
        )
    )
    df = make_points_df(spark, points)
    exact_scores = geometry.lof_by_id(points, 5)
    approx_rows = collect_rows(lof.approx_lof_scores(df, 5, cell_rows=150))
    assert (
        np.mean(
            [
                math.isclose(score, exact_scores[id_], rel_tol=0.05)
                for id_, *_, score in approx_rows
            ]
        )
        >= 0.98
    )
    with large_input_plans(spark):
        assert_same_rows(
            lof.approx_lof_scores(df.repartition(3), 5, cell_rows=150), approx_rows
        )


def test_cells_enclosed_by_radius_are_counted_without_scanning(spark, large_plans):
    points = make_random_points(900)
    index = point_index.PointIndex(make_points_df(spark, points))
    routes = index.count_enclosed(index.points, "1e6D")
    assert collect_rows(routes.selectExpr("n_enclosed", "size(cells)").distinct()) == [
        (900, 0)
    ]
    expected = [
        (id_, n_near) for id_, (_, _, n_near) in geometry.dbscan(points, 50, 3).items()
    ]
    assert_same_rows(
        radius.count_within_radius(index.points, index, 50).select("id", "n_near"),
        expected,
    )


def test_intra_cell_edges_are_aggregated_before_materialization(spark):
    points = make_random_points(1500)
    with large_input_plans(spark, task_rows=1600):
        index = point_index.PointIndex(make_points_df(spark, points))
        n_outer_edges = (
            lof.sum_inner_edges(neighbors.knn_join(index, 4))
            .selectExpr("sum(size(neighbor_ids))")
            .first()[0]
        )
        assert 0 < n_outer_edges < 0.4 * 4 * len(points)
        assert_same_rows(
            lof.lof_scores(index, 4),
            [(id_, *scores) for id_, scores in geometry.lof(points, 4).items()],
        )


def test_approx_dbscan_cluster_id_does_not_collide_with_noise_label(spark):
    df = make_points_df(spark, {-1: [0], 5: [0], 6: [0], 7: [50]})
    assert_same_rows(
        dbscan.approx_dbscan(df, eps=1), [(-1, -2), (5, -2), (6, -2), (7, -1)]
    )


@pytest.mark.parametrize("extra_leaders, ring_cells", [(0, 2048), (150, 16)])
def test_bound_pruning_returns_exact_top_outliers(
    spark, large_plans, monkeypatch, extra_leaders, ring_cells
):
    monkeypatch.setattr(cell_tree, "RING_CELLS", ring_cells)
    monkeypatch.setattr(kdistance, "EXTRA_LEADERS", extra_leaders)
    points = dict(enumerate(np.random.default_rng(1).standard_t(3, (600, 3)).tolist()))
    outliers = kdistance.kdistance_outliers(make_points_df(spark, points), k=3, n=8)
    assert_same_rows(
        outliers.select("outlier_rank", "id", "kdist"),
        geometry.rank_top_scores(geometry.kdists(points, 3), 8),
    )


def test_dbscan_is_exact_across_shards_and_with_shared_border_points(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_CELLS", 3)
    points = make_random_points(500)
    labels = dbscan.dbscan(make_points_df(spark, points), 5, min_samples=6).select(
        "id", "role", "cluster", "n_near"
    )
    assert_same_rows(
        labels, [(id_, *label) for id_, label in geometry.dbscan(points, 5, 6).items()]
    )


def test_dense_clusters_merge_only_if_closest_pair_is_within_eps(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(point_index, "MAX_FAN_OUT", 1)
    rng = np.random.default_rng(0)
    blobs = [rng.uniform(0, 1, (130, 2)) + [x_offset, 0] for x_offset in (0, 6, 12.001)]
    boundary_points = [[1, 0.5], [6, 0.5], [7, 0.5], [12.001, 0.5]]
    points = dict(
        enumerate(
            rng.permutation(
                np.vstack([*blobs, boundary_points, rng.uniform(14, 80, (200, 2))])
            ).tolist()
        )
    )
    expected = [
        (id_, *label[:2]) for id_, label in geometry.dbscan(points, 5, 5).items()
    ]
    labels = dbscan.DensityClusters(
        make_points_df(spark, points), 5, min_samples=5
    ).labels()
    assert_same_rows(labels.select("id", "role", "cluster"), expected)


def test_lof_handles_task_retries_and_skewed_neighbors(spark, large_plans, monkeypatch):
    original_neighbor_lists = nearest.neighbor_lists

    def fail_on_first_attempt(*args, **kwargs):
        yield from original_neighbor_lists(*args, **kwargs)
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise OSError("this task was lost")

    monkeypatch.setattr(nearest, "neighbor_lists", fail_on_first_attempt)
    points = dict(
        enumerate(
            [[0.0] * 30] * 50 + np.random.default_rng(0).normal(size=(100, 30)).tolist()
        )
    )
    expected = [(id_, *scores) for id_, scores in geometry.lof(points, 3).items()]
    assert_same_rows(lof.lof_scores(make_points_df(spark, points), 3), expected)


def test_frequent_missing_value_patterns_use_dedicated_index(spark, large_plans):
    complete = make_random_points(150, 3)
    incomplete = {
        1000 + id_: [x, math.nan, z] if id_ else [math.nan, 1, z]
        for id_, (x, _, z) in make_random_points(30, 3, seed=1).items()
    }
    result_df = measure_zero_fill_effect(
        make_points_df(spark, complete | incomplete)
    ).select("id", "known_kdist")
    assert_same_rows(
        result_df,
        [
            (id_, pairs[4][1])
            for id_, pairs in geometry.k_nearest_neighbors(
                incomplete, complete, 5
            ).items()
        ],
    )


def make_point_changes(points, seed):
    """Return a change set of three deletes, three updates and three inserts, and the resulting points."""
    sampled_ids = random.Random(seed).sample(sorted(points), 6)
    new_vectors = list(make_random_points(6, seed=seed + 1).values())
    changes = dict(zip(sampled_ids + [-3, -2, 10**6], [None] * 3 + new_vectors))
    assert len(changes) <= refresh.MAX_INCREMENTAL_FRACTION * len(points)
    return changes, {
        id_: vector for id_, vector in (points | changes).items() if vector
    }


def test_incremental_graph_refresh_matches_full_recompute(spark, plans):
    points = make_random_points(500)
    changes, updated = make_point_changes(points, 0)
    graph = neighbors.knn_join(
        make_points_df(spark, points), 5, carry=["features"]
    ).checkpoint()
    refreshed = refresh.refresh_graph(
        graph, materialize_with_stats(make_points_df(spark, changes)), 5
    )
    assert_same_rows(
        neighbors.explode_edges(refreshed),
        geometry.graph_to_edges(geometry.build_knn_graph(updated, 5)),
    )


@pytest.mark.parametrize(
    "seed, eps, min_samples", [(0, 3.0, 3), (1, 3.6, 5), (2, 4.0, 6)]
)
def test_incremental_label_refresh_matches_full_recompute(
    spark, seed, eps, min_samples
):
    def compute_labels(points):
        return [
            (id_, points[id_], *label[:2])
            for id_, label in geometry.dbscan(points, eps, min_samples).items()
        ]

    points = make_random_points(900)
    changes, updated = make_point_changes(points, seed)
    labels_df = create_small_df(
        spark,
        compute_labels(points),
        "id bigint, features array<double>, role string, cluster bigint",
    )
    assert_same_rows(
        refresh.refresh_labels(
            labels_df,
            materialize_with_stats(make_points_df(spark, changes)),
            eps,
            min_samples,
        ),
        compute_labels(updated),
    )
