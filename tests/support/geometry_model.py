"""Brute-force reference implementations of k-NN, LOF, DBSCAN and k-means. Points are dicts from id to vector."""

import math

import numpy as np

from tests.support.made_up import MEASURES


def complete_points(portal, table, measures=MEASURES):
    vectors = {
        next(iter(row.values())): [row[name] for name in measures]
        for row in portal.rows(table)
    }
    return {
        id_: vector for id_, vector in vectors.items() if all(map(is_finite, vector))
    }


def updated_well_points(portal):
    upserted_ids = {row["well_id"] for row in portal.rows("new_wells")}
    unchanged = {
        id_: vector
        for id_, vector in complete_points(portal, "wells").items()
        if id_ not in upserted_ids
    }
    return unchanged | complete_points(portal, "new_wells")


def is_finite(value):
    return value is not None and math.isfinite(value)


def sq_dists(queries, points):
    """Yield each query's id and squared distances to ``points``, ordered by point id. NaN dimensions are ignored."""
    columns = np.array([points[id_] for id_ in sorted(points)], dtype=float).T.copy()
    for id_, vector in queries.items():
        with np.errstate(over="ignore"):
            sq_diffs = (
                (columns - np.array(vector, dtype=float)[:, None]) ** 2
                if points
                else np.empty((0, 0))
            )
            yield id_, np.nansum(sq_diffs, axis=0)


def k_nearest_neighbors(queries, points, k, exclude="nothing"):
    """Return each query's k nearest neighbors as ``(id, dist)``, sorted by distance and then id."""
    ids = np.array(sorted(points), dtype=np.int64)
    neighbors = {}
    for id_, sq_dist in sq_dists(queries, points):
        order = np.argsort(sq_dist, kind="stable")
        if exclude != "nothing":
            order = (
                order[ids[order] != id_]
                if exclude == "self"
                else order[sq_dist[order] > 0]
            )
        neighbors[id_] = list(
            zip(ids[order[:k]].tolist(), np.sqrt(sq_dist[order[:k]]).tolist())
        )
    return neighbors


def build_knn_graph(points, k):
    return k_nearest_neighbors(points, points, k, "self")


def graph_to_edges(graph):
    return [
        (id_, rank, *edge)
        for id_, neighbors in graph.items()
        for rank, edge in enumerate(neighbors, start=1)
    ]


def kdists(points, k):
    return {
        id_: edges[k - 1][1] if len(edges) >= k else None
        for id_, edges in build_knn_graph(points, k).items()
    }


def rank_top_scores(scores, n, decimals=None):
    """Return ``(rank, id, score)`` for the ``n`` highest scores, breaking ties by id."""
    order = sorted(
        scores,
        key=lambda id_: (
            -(scores[id_] if decimals is None else round(scores[id_], decimals)),
            id_,
        ),
    )
    return [(rank, id_, scores[id_]) for rank, id_ in enumerate(order[:n], start=1)]


def lof(points, k, queries=None, with_self=False):
    """Return ``(kdist, lrd, lof)`` for each point, or for each query scored against the points."""
    graph = build_knn_graph(points, k)

    def compute_lrd(neighbors):
        total_reach_dist = sum(
            max(dist, graph[neighbor_id][-1][1]) for neighbor_id, dist in neighbors
        )
        return (
            (len(neighbors) + with_self) / total_reach_dist
            if total_reach_dist
            else math.inf
        )

    lrds = {id_: compute_lrd(neighbors) for id_, neighbors in graph.items()}
    scores = {}
    for id_, neighbors in (
        graph if queries is None else k_nearest_neighbors(queries, points, k)
    ).items():
        lrd = compute_lrd(neighbors)
        neighbor_lrds = [lrds[neighbor_id] for neighbor_id, _ in neighbors] + [
            lrd
        ] * with_self
        scores[id_] = (
            neighbors[-1][1],
            lrd,
            1.0 if lrd == math.inf else sum(neighbor_lrds) / len(neighbor_lrds) / lrd,
        )
    return scores


def lof_by_id(points, k, **options):
    return {id_: scores[2] for id_, scores in lof(points, k, **options).items()}


def ids_within_radius(queries, points, radius):
    ids = np.array(sorted(points), dtype=np.int64)
    return {
        id_: ids[np.sqrt(sq_dist) <= radius].tolist()
        for id_, sq_dist in sq_dists(queries, points)
    }


def dbscan(points, eps=1000, min_samples=3):
    """Return ``(role, cluster, n_near)`` for each point."""
    neighborhoods = ids_within_radius(points, points, eps)
    core_ids = {id_ for id_ in points if len(neighborhoods[id_]) >= min_samples}
    cluster_by_id = {}
    for seed_id in sorted(core_ids):
        stack = [seed_id]
        while stack:
            if (id_ := stack.pop()) not in cluster_by_id:
                cluster_by_id[id_] = seed_id
                stack += core_ids.intersection(neighborhoods[id_])
    labels = {}
    for id_, neighbors in neighborhoods.items():
        clusters = [
            cluster_by_id[neighbor_id]
            for neighbor_id in neighbors
            if neighbor_id in core_ids
        ]
        labels[id_] = (
            "core" if id_ in core_ids else "border" if clusters else "noise",
            min(clusters, default=-1),
            len(neighbors),
        )
    return labels


def dbscan_noise_ids(points, eps=1000, min_samples=3):
    return {
        id_
        for id_, label in dbscan(points, eps, min_samples).items()
        if label[0] == "noise"
    }


def assign_to_centers(points, centers):
    """Return ``(center id, dist)`` of each point's nearest center. Centers given as a list are indexed from 0."""
    centers = centers if isinstance(centers, dict) else dict(enumerate(centers))
    return {
        id_: neighbors[0]
        for id_, neighbors in k_nearest_neighbors(points, centers, 1).items()
    }


def lloyd_step(points, centers):
    """Run one iteration of Lloyd's algorithm and return the updated centers."""
    assignments = assign_to_centers(points, centers)
    clusters = {
        center: [points[id_] for id_ in points if assignments[id_][0] == center]
        for center in centers
    }
    return {
        center: np.mean(members, axis=0).tolist() if members else centers[center]
        for center, members in clusters.items()
    }


def kmeans_cost(points, centers):
    return sum(dist * dist for _, dist in assign_to_centers(points, centers).values())


def assert_good_fit(points, centers):
    """Assert that the centers lie in the points' bounding box and another iteration cuts the cost by at most 5%."""
    values = np.array(list(points.values()))
    assert (values.min(axis=0) <= centers).all() and (
        centers <= values.max(axis=0)
    ).all()
    assert (
        kmeans_cost(points, lloyd_step(points, dict(enumerate(centers))))
        >= 0.95 * kmeans_cost(points, centers) - 1e-9
    )


def standardize_points(points):
    values = np.array(list(points.values()))
    non_constant = values[:, np.ptp(values, axis=0) > 0]
    return dict(zip(points, (non_constant / non_constant.std(axis=0)).tolist()))


def assert_between_clusterings(points, actual, inner_eps, outer_eps):
    """Assert that ``actual`` splits no DBSCAN cluster at ``inner_eps`` and merges no two clusters at ``outer_eps``."""
    inner = dbscan(points, inner_eps)
    outer = dbscan(points, outer_eps)
    neighborhoods = ids_within_radius(points, points, outer_eps)
    assert actual.keys() == points.keys()
    candidates = {}
    for id_, cluster_id in actual.items():
        assert cluster_id != -1 or inner[id_][0] == "noise"
        assert inner[id_][0] != "core" or cluster_id == actual[inner[id_][1]]
        if cluster_id != -1:
            reachable = {
                outer[neighbor_id][1]
                for neighbor_id in neighborhoods[id_]
                if outer[neighbor_id][0] == "core"
            }
            candidates[cluster_id] = candidates.get(cluster_id, reachable) & reachable
    assert all(candidates.values())
