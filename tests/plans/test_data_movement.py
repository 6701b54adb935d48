"""Tests for how much data large-input plans checkpoint, shuffle and send to Python workers."""

import re

import numpy as np
import pytest

from rowsieve.jobs import dbscan, kdistance
from rowsieve.operators import accuracy, consensus, lof
from rowsieve.operators.dbscan import DensityClusters
from rowsieve.operators.neighbors import knn_join
from rowsieve.operators.univariate import find_univariate_outliers
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import create_small_df
from rowsieve.plans.storage import materialize_with_stats
from tests.support.harness import (
    assert_same_rows,
    large_input_plans,
    make_points_df,
    collect_rows,
)


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record every checkpoint call as a (source DataFrame, checkpointed DataFrame) pair."""
    df_class, calls = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        calls.append((df, original_checkpoint(df)))
        return calls[-1][1]

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return calls


@pytest.fixture
def grouped_points(spark):
    """Return points in many small groups, one group of duplicates, and one group too large for a cell."""
    rng = np.random.default_rng(0)
    groups = np.repeat(np.arange(62), [12, *rng.integers(3, 16, 60), 150]).tolist()
    rows = [
        (id_, group, (rng.normal(size=3) * min(group, 1)).tolist())
        for id_, group in enumerate(groups)
    ]
    return create_small_df(
        spark, rows, "id bigint, group_key bigint, features array<double>"
    )


def test_knn_join_does_not_checkpoint_small_groups(spark, grouped_points, checkpoints):
    expected = collect_rows(knn_join(grouped_points, 6))
    with large_input_plans(spark, task_rows=400):
        index = PointIndex(grouped_points)
        checkpoints.clear()
        assert_same_rows(knn_join(index, 6), expected)
    assert all(
        checkpointed.count() < index.n_rows / 2 for _, checkpointed in checkpoints
    )


def test_lof_joins_exclude_intra_partition_edges(spark, grouped_points, monkeypatch):
    graph = materialize_with_stats(
        knn_join(grouped_points, 8).repartition(1).sortWithinPartitions("id")
    )
    expected_single_k = collect_rows(lof.lof_from_graph(graph, 6, ["group_key"]))
    expected_multi_k = collect_rows(lof.multi_k_lof_from_graph(graph, [8, 3]))
    joined_edge_counts = []
    original_by_neighbor = lof.by_neighbor
    monkeypatch.setattr(
        lof,
        "by_neighbor",
        lambda edges: joined_edge_counts.append(edges.count())
        or original_by_neighbor(edges),
    )
    two_partition_graph = materialize_with_stats(
        graph.rows.repartitionById(2, (graph.rows.id % 40 == 0).cast("int"))
    )
    with large_input_plans(spark, task_rows=1000):
        assert_same_rows(lof.lof_from_graph(graph, 6, ["group_key"]), expected_single_k)
        assert_same_rows(
            lof.multi_k_lof_from_graph(two_partition_graph, [8, 3]), expected_multi_k
        )
    assert joined_edge_counts[0] == 0
    assert 0 < joined_edge_counts[1] < 4 * graph.n_rows


def max_python_operators_per_stage(plan: str) -> int:
    """Return the maximum number of Python operators chained without a shuffle. Each needs its own Python worker."""
    ancestors, max_count = [(-1, 0)], 0
    for indent, operator in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)", plan, re.MULTILINE
    ):
        while ancestors[-1][0] >= len(indent):
            ancestors.pop()
        n_python_ops = (
            0
            if "Exchange" in operator
            else ancestors[-1][1] + bool(re.search("Python|InArrow", operator))
        )
        ancestors.append((len(indent), n_python_ops))
        max_count = max(max_count, n_python_ops)
    return max_count


@pytest.mark.parametrize(
    "job",
    [
        kdistance.outliers_in_every_file,
        kdistance.standardized_kdistance_outliers,
        dbscan.dbscan_labels,
    ],
)
def test_each_task_needs_only_one_python_worker(made_up, checkpoints, capsys, job):
    with large_input_plans(made_up.spark, task_rows=128):
        job(made_up.spark, str(made_up.folder)).explain()
        for df, _ in checkpoints:
            df.selectExpr("*").explain()
    assert max_python_operators_per_stage(capsys.readouterr().out) == 1


@pytest.mark.parametrize("group_size", [50, 6000])
def test_sort_parallelism_scales_beyond_session_shuffle_partitions(
    spark, capsys, group_size
):
    values = spark.range(6100).selectExpr(
        "id", f"id DIV {group_size} AS col_no", "double(hash(id) % 5000) AS value"
    )
    expected = collect_rows(find_univariate_outliers(values, ["col_no"]))
    with large_input_plans(spark):
        outliers = find_univariate_outliers(values, ["col_no"])
        outliers.explain()
        assert_same_rows(outliers, expected)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*?(\d+)\),", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) >= 6000 / 256


def test_dbscan_does_not_checkpoint_small_groups_again(
    spark, grouped_points, checkpoints
):
    expected = collect_rows(
        DensityClusters(grouped_points, 0.6, 3, count_all=True).labels()
    )
    with large_input_plans(spark, task_rows=400):
        index = PointIndex(grouped_points)
        checkpoints.clear()
        assert_same_rows(
            DensityClusters(index, 0.6, 3, count_all=True).labels(), expected
        )
    assert all(
        checkpointed.count() < index.n_rows / 2 for _, checkpointed in checkpoints
    )


def test_full_neighbor_lists_are_checkpointed_only_for_cross_cell_searches(
    spark, checkpoints
):
    points = make_points_df(spark, {id_: [id_**1.1] for id_ in range(600)})
    settings = {"kdist_ks": [2, 12], "lof_ks": [], "kmeans_iterations": [], "radii": []}
    expected = collect_rows(
        accuracy.compute_detector_scores(PointIndex(points), None, **settings)
    )
    checkpoints.clear()
    with large_input_plans(spark, task_rows=800):
        assert_same_rows(
            accuracy.compute_detector_scores(PointIndex(points), None, **settings),
            expected,
        )
    graphs = [
        checkpointed
        for _, checkpointed in checkpoints
        if "sq_dists" in checkpointed.columns
    ]
    assert 0 < sum(graph.where("size(sq_dists) = 12").count() for graph in graphs) < 150


def test_shared_knn_graph_is_checkpointed_once(spark, checkpoints):
    points = make_points_df(spark, {id_: [id_**1.1] for id_ in range(600)})
    centers = make_points_df(spark, {0: [0]})
    expected = collect_rows(
        consensus.compute_detector_votes(points, centers, lof_k=6, eps=2)
    )
    checkpoints.clear()
    with large_input_plans(spark, task_rows=800):
        assert_same_rows(
            consensus.compute_detector_votes(points, centers, lof_k=6, eps=2), expected
        )
    graphs = [
        checkpointed
        for _, checkpointed in checkpoints
        if "sq_dists" in checkpointed.columns and "cells" not in checkpointed.columns
    ]
    assert 0 < sum(graph.count() for graph in graphs) < 150
