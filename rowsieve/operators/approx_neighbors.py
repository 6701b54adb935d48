"""Approximate k-nearest-neighbour graph construction, with a per-point cost independent of table size.

In high dimensions, an exact search must visit most cells. Instead, each random projection tree randomly rotates the
space and partitions it into fixed-size cells, and points are compared only within their own cell. Neighbours split by
one tree share a cell in another, so a few trees are added per pass until the graph barely improves (Dasgupta and
Freund, STOC 2008).
"""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame

from rowsieve.operators.neighbors import (
    local_knn_lists,
    knn_join,
    knn_lookup,
    merge_neighbor_lists,
)
from rowsieve.plans.partitioning import RandomTrees
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.storage import Stored, materialize_with_stats

TREES_PER_PASS = 4


def approx_knn_join(
    points: DataFrame | Stored,
    k: int,
    *,
    tolerance: float = 0.15,
    cell_rows: int = 4096,
    seed: int = 0,
) -> Stored:
    """Return a materialised approximation of the ``knn_join`` graph, with exact distances. Points must have features.

    The search stops once a pass updates at most a ``tolerance`` fraction of all neighbours; the remaining error rate
    is much lower than that. The ``n_trees`` metric is the number of cells searched per point. The result is
    deterministic given the points and ``seed``, and is exact if all points fit in one cell.
    """
    stored_points = (
        points if isinstance(points, Stored) else materialize_with_stats(points)
    )
    cell_rows = max(cell_rows, 16 * k)
    if stored_points.n_rows <= cell_rows:
        return replace(
            materialize_with_stats(knn_join(PointIndex(stored_points), k)),
            metrics={"n_trees": 1},
        )
    graph = None
    for first_tree in count(0, TREES_PER_PASS):
        seeds = [
            (seed, tree) for tree in range(first_tree, first_tree + TREES_PER_PASS)
        ]
        candidates_df = local_knn_lists(
            PointIndex(stored_points, RandomTrees(stored_points, cell_rows, seeds)), k
        )
        candidates_df = candidates_df.selectExpr(
            "*", "CAST(NULL AS ARRAY<BIGINT>) AS known"
        )
        if graph is not None:
            candidates_df = candidates_df.unionByName(
                graph.rows.selectExpr("*", "neighbor_ids AS known")
            )
        n_new_expr = "sum(size(array_except(neighbor_ids, known)))"
        merged_df = merge_neighbor_lists(candidates_df, k, overlapping=True)
        graph = materialize_with_stats(
            merged_df, n_new=n_new_expr, shortest="min(size(sq_dists))"
        ).drop("known")
        if (
            first_tree
            and graph.metrics["n_new"] <= tolerance * k * stored_points.n_rows
        ):
            break
    if graph.metrics["shortest"] < k:
        graph = _fill_incomplete_neighbors(graph, stored_points, k)
    return replace(graph, metrics={"n_trees": first_tree + TREES_PER_PASS})


def _fill_incomplete_neighbors(graph: Stored, points: Stored, k: int) -> Stored:
    """Fall back to exact search for the rare points that landed in a nearly empty cell in every tree."""
    incomplete_df = points.rows.join(
        graph.rows.where(f"size(sq_dists) < {k}"), "id", "left_semi"
    )
    exact_df = knn_lookup(incomplete_df, PointIndex(points), k, exclude="self")
    return materialize_with_stats(
        graph.rows.where(f"size(sq_dists) = {k}").unionByName(exact_df)
    )
