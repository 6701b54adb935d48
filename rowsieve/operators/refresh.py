"""Incremental refresh of stored results after points are inserted, updated or deleted.

``changes`` has one row per changed ``id`` with its new ``features``, or null for a deleted point. When few points
change, only their neighbourhoods are recomputed. The result always matches a full recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowsieve.functions import sql
from rowsieve.kernels.block import FLOAT_TOLERANCE
from rowsieve.operators.dbscan import DensityClusters
from rowsieve.operators.neighbors import knn_join, knn_lookup, merge_graphs
from rowsieve.operators.radius import count_within_radius
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.storage import Stored, materialize, materialize_with_stats

# Each change affects dozens of other points, so a full recompute is cheaper above this fraction of changed points.
MAX_INCREMENTAL_FRACTION = 0.02


def filter_changed_points(existing: DataFrame, updates: DataFrame) -> Stored:
    """Return the ``updates`` whose features differ from the existing ones, dropping any that were already applied."""
    previous = existing.selectExpr("id", "features AS before")
    return materialize_with_stats(
        updates.join(previous, "id", "left")
        .where("NOT features <=> before")
        .drop("before")
    )


def diff_by_id(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``id`` whose ``columns`` differ, with the new values and ``old_<column>``. A missing side is null."""
    previous = old.selectExpr("id", *(f"{name} AS old_{name}" for name in columns))
    is_unchanged = sql.all_of([f"{name} <=> old_{name}" for name in columns])
    return (
        new.select("id", *columns)
        .join(previous, "id", "full")
        .where(f"NOT ({is_unchanged})")
    )


def refresh_graph(graph: DataFrame, changes: Stored, k: int) -> DataFrame:
    """Incrementally update a k-NN graph that includes each point's ``features``.

    A point that lost no neighbours can only gain upserted points as neighbours, so it is compared only with those.
    """
    unchanged, upserts, index = _apply_changes(graph, changes)
    index.require_rows(k + 1)
    if changes.n_rows > MAX_INCREMENTAL_FRACTION * index.n_rows:
        return knn_join(index, k, carry=["features"])
    edges = unchanged.selectExpr("id AS owner", "explode(neighbor_ids) AS id")
    stale_edges = join_lookup(edges, changes.drop("features"), ["id"], unique="owner")
    stale_ids = materialize(stale_edges.selectExpr("owner AS id").distinct())
    valid_graph = unchanged.join(stale_ids, "id", "left_anti").select(
        "id", "features", "neighbor_ids", "sq_dists"
    )
    new_neighbors = knn_lookup(
        valid_graph.selectExpr("id", "features", f"sq_dists[{k - 1}] AS reach"),
        upserts,
        k,
    )
    to_recompute = (
        unchanged.join(stale_ids, "id", "left_semi")
        .select("id", "features")
        .unionByName(upserts)
    )
    return merge_graphs(valid_graph, new_neighbors, k).unionByName(
        knn_lookup(to_recompute, index, k, exclude="self", carry=["features"])
    )


def refresh_labels(
    labels: DataFrame, changes: Stored, eps: float, min_samples: int
) -> DataFrame:
    """Incrementally update DBSCAN labels ``(id, features, role, cluster)``.

    Only clusters within two ``eps`` hops of a change can merge, split or change id, and only points within one hop of
    those can get a new label. They are reclustered together with the full clusters and points their labels depend on.
    """
    unchanged, upserts, index = _apply_changes(labels, changes)
    if changes.n_rows > MAX_INCREMENTAL_FRACTION * index.n_rows:
        return DensityClusters(index, eps, min_samples).labelled_points()
    current = materialize(unchanged.unionByName(upserts, allowMissingColumns=True))

    def find_within_hops(seeds: DataFrame, hops: int) -> DataFrame:
        """Return current points within ``hops * eps`` of a seed. Tolerance grows per hop to cover rounding error."""
        radius = hops * eps * (1 + FLOAT_TOLERANCE * (hops - 1))
        counts = count_within_radius(
            current, seeds.select("id", "features"), radius, enough=1
        )
        return materialize(counts.where("n_near > 0").drop("n_near"))

    def expand_to_clusters(points: DataFrame) -> DataFrame:
        cluster_ids = points.where("role = 'core'").select("cluster").distinct()
        core_points = join_lookup(
            current.where("role = 'core'"), cluster_ids, ["cluster"], unique="id"
        )
        return points.where("NOT role <=> 'core'").unionByName(core_points)

    old_positions = labels.join(changes.rows, "id", "left_semi").select(
        "id", "features"
    )
    affected = expand_to_clusters(
        find_within_hops(old_positions.unionByName(upserts), 2)
    )
    to_recluster = find_within_hops(
        expand_to_clusters(find_within_hops(affected, 2)), 1
    ).select("id", "features")
    stale_ids = find_within_hops(affected, 1).select("id")
    new_labels = (
        DensityClusters(to_recluster, eps, min_samples)
        .labelled_points()
        .join(stale_ids, "id", "left_semi")
    )
    return current.join(stale_ids, "id", "left_anti").unionByName(new_labels)


def _apply_changes(
    existing: DataFrame, changes: Stored
) -> tuple[DataFrame, DataFrame, PointIndex]:
    """Return the unchanged rows, the upserted points, and an index over both."""
    unchanged = existing.join(changes.rows, "id", "left_anti")
    upserts = changes.rows.where("features IS NOT NULL")
    return (
        unchanged,
        upserts,
        PointIndex(unchanged.select("id", "features").unionByName(upserts)),
    )
