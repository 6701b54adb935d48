"""DBSCAN clustering (Ester, Kriegel, Sander and Xu, KDD 1996), with results that do not depend on row order.

A point is *core* if at least ``min_samples`` points, itself included, lie within ``eps``; *border* if it is not core
but lies within ``eps`` of a core point; and *noise* otherwise. Core points connected by steps of at most ``eps`` form
a cluster, labeled with its lowest core point id. A border point takes the lowest cluster label within ``eps``.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from rowsieve.functions import sql
from rowsieve.functions.distances import kth_distance, mean_vector
from rowsieve.kernels.radius import clusters_of_whole_groups, touched_pieces
from rowsieve.operators.neighbors import knn_join, knn_lookup
from rowsieve.operators.radius import (
    SQUARED_RADIUS,
    count_within_radius,
    snap_to_grid_expr,
    with_radius,
)
from rowsieve.operators.rows import sample_rows
from rowsieve.plans.blocks import BlockTask
from rowsieve.plans.components import connected_components
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import (
    Stored,
    materialize,
    materialize_with_stats,
    materialize_with_subset,
)

NOISE_LABEL = -1
# Lookup budget, per core point in the table, for the sampling pass that links local components in dense data.
SCOUT_VISITS = 0.1


class DensityClusters:
    """DBSCAN clustering of a table of points. ``eps`` may be a SQL expression that is constant within each group.

    Each block of the neighbor join links its own core points into local components (``pieces``) and reports which
    components lie within ``eps`` of each point. Neighbor pairs are never materialized; only the edges between local
    components go through the distributed connected components step.
    """

    def __init__(
        self,
        points: DataFrame | PointIndex,
        eps: float | str,
        min_samples: int,
        *,
        count_all: bool = False,
    ):
        """With ``count_all``, ``n_near`` is exact. Otherwise counting may stop once a point is known to be core."""
        self._index = PointIndex.of(points)
        self._eps = eps
        self._min_samples = min_samples
        self._searches = with_radius(self._index.points, eps)
        self._enough = None if count_all else min_samples
        self._keys = [
            name for name in ("id", "group_key") if name in self._searches.columns
        ]
        self._facts = [*self._keys, "n_near", "is_core"]

    def labels(self) -> DataFrame:
        """Return ``id``, ``group_key`` if present, ``n_near``, ``role`` and ``cluster`` (``NOISE_LABEL`` for noise)."""
        if not self._index.has_small_groups:
            return _with_role(self._with_cluster(self._own_touches))
        labels = _with_role(self._clusters_of_small_groups())
        large_groups = self._index.large_groups
        if large_groups is None:
            return labels
        large_clustering = DensityClusters(
            large_groups, self._eps, self._min_samples, count_all=self._enough is None
        )
        return labels.unionByName(large_clustering.labels())

    def labelled_points(self) -> DataFrame:
        """Return each point's ``id``, ``features``, ``role`` and ``cluster``."""
        return self._index.points.select("id", "features").join(
            self.labels().select("id", "role", "cluster"), "id"
        )

    def place(self, queries: DataFrame) -> DataFrame:
        """Assign new points to the existing clusters, returning ``id``, ``n_cores`` within ``eps`` and ``cluster``."""
        counts = count_within_radius(
            with_radius(queries, self._eps), self._cores, "radius"
        )
        labeled = self._with_cluster(
            self._touches(counts.selectExpr("*", "false AS is_core"))
        )
        return labeled.selectExpr("id", "n_near AS n_cores", "cluster").fillna(
            {"cluster": NOISE_LABEL}
        )

    @cached_property
    def _counted(self) -> tuple[DataFrame, Stored]:
        counts = count_within_radius(
            self._searches, self._index, "radius", enough=self._enough
        )
        return materialize_with_subset(
            counts.selectExpr("*", f"n_near >= {self._min_samples} AS is_core"),
            "is_core",
        )

    @property
    def _points(self) -> DataFrame:
        return self._counted[0]

    @cached_property
    def _cores(self) -> PointIndex:
        return PointIndex(self._counted[1].drop("radius", "n_near", "is_core"))

    def _clusters_of_small_groups(self) -> DataFrame:
        """Count neighbors and assign clusters in a single pass for groups that fit in one block."""
        count_limit = self._enough or float("inf")
        kernel = partial(
            clusters_of_whole_groups,
            min_samples=self._min_samples,
            enough=count_limit,
            carry=self._keys,
        )
        added_schema = (
            StructType().add("n_near", LongType()).add("pieces", ArrayType(LongType()))
        )
        clustered = self._index.join_small_groups(
            BlockTask(kernel, self._keys, added_schema),
            partial(with_radius, radius=self._eps),
        )
        is_core = f"n_near >= {self._min_samples} AS is_core"
        return clustered.selectExpr(
            *self._keys, "n_near", is_core, "array_min(pieces) AS cluster"
        )

    def _touches(self, queries: DataFrame) -> DataFrame:
        """Return each query's attributes with all local components (``pieces``) within ``eps`` of it."""
        adjacency = self._cores.join_near(
            queries, SQUARED_RADIUS, _build_component_lookup_task(self._facts)
        )
        return (
            adjacency
            if self._cores.is_broadcast
            else _collect_components_per_point(adjacency)
        )

    @cached_property
    def _own_touches(self) -> DataFrame:
        """The points with enough adjacent components to connect every cluster and assign every border point.

        When cells are much smaller than ``eps``, a sample of core points links most components first. The other core
        points then search only for clusters they are not yet linked to, which keeps the cost linear in dense regions.
        """
        cores = self._points.where("is_core")
        fan_out = self._cores.excess_fan_out(cores, SQUARED_RADIUS)
        if not fan_out:
            return self._touches(self._points)
        sampled_cores = sample_rows(cores, "id", SCOUT_VISITS / fan_out)
        seed_adjacency = self._touches(
            sampled_cores.union(self._points.where("NOT is_core"))
        )
        local_adjacency = _collect_components_per_point(
            self._cores.join_home(cores, _build_component_lookup_task(self._facts))
        )
        initial_labels = _with_lowest_cluster(
            local_adjacency, _merge_local_components(seed_adjacency)
        ).select("id", "cluster")
        routes = self._cores.partitioner.with_cells_of_other_clusters(
            cores.join(initial_labels, "id"), SQUARED_RADIUS
        )
        _, remote_adjacency = self._cores.join_cells(
            routes, _build_component_lookup_task(self._facts)
        )
        return _collect_components_per_point(
            seed_adjacency.union(local_adjacency).union(
                remote_adjacency.where("size(pieces) > 0")
            )
        )

    @cached_property
    def _clusters(self) -> Stored:
        return _merge_local_components(self._own_touches)

    def _with_cluster(self, adjacency: DataFrame) -> DataFrame:
        """Assign cluster labels. If all core points share one block, its local components are already the clusters."""
        if self._cores.is_broadcast:
            return adjacency.selectExpr(*self._facts, "array_min(pieces) AS cluster")
        return _with_lowest_cluster(adjacency, self._clusters)


def dbscan(
    points: DataFrame | PointIndex, eps: float | str = 1000.0, min_samples: int = 3
) -> DataFrame:
    """Return each point's ``id``, ``role``, ``cluster`` and ``n_near``, the exact number of points within ``eps``."""
    return DensityClusters(points, eps, min_samples, count_all=True).labels()


def find_noise_points(
    points: DataFrame | PointIndex, eps: float = 1000.0, min_samples: int = 3
) -> DataFrame:
    """Return the ``id`` of each noise point without building clusters. The cost does not depend on density."""
    index = PointIndex.of(points)
    graph = knn_lookup(
        index.points, index, max(min_samples - 1, 1), exclude="self", within=eps
    )
    return find_noise_from_graph(graph, eps, min_samples)


def find_noise_from_graph(
    graph: DataFrame, eps: float | str, min_samples: int
) -> DataFrame:
    """Return the ``id`` of each noise point, given a kNN graph with at least ``min_samples`` - 1 neighbors per point.

    A non-core point's neighbor list contains every point within ``eps``. The point is noise if none of those is core,
    that is, if the number of non-core points that list it equals its own number of neighbors within ``eps``.
    """
    eps_neighbors = "slice(neighbor_ids, 1, size(filter(sq_dists, sq_dist -> sqrt(sq_dist) <= radius)))"
    non_core = (
        with_radius(graph, eps)
        .selectExpr("id", f"{eps_neighbors} AS close")
        .where(f"size(close) + 1 < {min_samples}")
    )
    exploded = non_core.selectExpr(
        "size(close) AS n_close", "posexplode(array_prepend(close, id)) AS (place, id)"
    )
    counts = aggregate(
        exploded,
        ["id"],
        n_close="max(n_close) FILTER (WHERE place = 0)",
        n_sparse="count_if(place > 0)",
    )
    return counts.where("n_close = n_sparse").select("id")


def approx_dbscan(
    points: DataFrame, eps: float = 1000.0, min_samples: int = 3, tolerance: float = 0.1
) -> DataFrame:
    """Return ``(id, cluster)`` for a clustering between the exact ones at ``eps`` and ``eps * (1 + tolerance)``.

    Points are snapped to a fine grid, which turns near-duplicates into exact duplicates that need no comparisons. This
    bounds the work even when two very dense clusters almost touch, the one case where the exact plan is expensive.
    """
    max_shift = eps * tolerance / 4
    snapped = points.selectExpr(
        "id", f"{snap_to_grid_expr('features', max_shift)} AS features"
    )
    labels = DensityClusters(snapped, eps + 2 * max_shift, min_samples).labels()
    # The output omits the role, so shift negative labels to keep a cluster with id -1 distinct from noise.
    return labels.selectExpr(
        "id", "IF(cluster < 0 AND role != 'noise', cluster - 1, cluster) AS cluster"
    )


def summarize_clusters(labeled_points: DataFrame, n_features: int) -> DataFrame:
    """Return each cluster's ``n_core``, ``n_border``, ``center`` and distance (``gap``) to the nearest other center."""
    clusters = aggregate(
        labeled_points.where("role != 'noise'"),
        ["cluster AS id"],
        n_core="count_if(role = 'core')",
        n_border="count_if(role = 'border')",
        features=mean_vector("features", n_features),
    )
    graph = knn_join(clusters, 1, carry=["n_core", "n_border", "features"])
    return graph.selectExpr(
        "id AS cluster",
        "n_core",
        "n_border",
        "features AS center",
        f"{kth_distance(1)} AS gap",
    )


def eps_sweep(
    points: DataFrame, radii: Sequence[float], min_samples: int = 3
) -> DataFrame:
    """Return the point count per role, ``n_clusters`` and ``largest_cluster_cores`` for each ``eps``.

    The points are replicated into one group per radius, so a single clustering run covers all radii.
    """
    radius_expr = f"explode({sql.double_array(sorted(set(radii)))})"
    replicated = materialize(points.select("features")).selectExpr(
        "features", f"{radius_expr} AS group_key"
    )
    grouped = replicated.selectExpr("monotonically_increasing_id() AS id", "*")
    labels = DensityClusters(grouped, "group_key", min_samples).labels()
    roles = ("core", "border", "noise")
    clusters = aggregate(
        labels,
        ["group_key", "cluster"],
        **{role: f"count_if(role = '{role}')" for role in roles},
    )
    totals = aggregate(
        clusters,
        ["group_key AS eps"],
        **{f"n_{role}": f"sum({role})" for role in roles},
        n_clusters="count_if(core > 0)",
        largest_cluster_cores="max(core)",
    )
    return (
        points.sparkSession.sql(f"SELECT {radius_expr} AS eps")
        .join(totals, "eps", "left")
        .fillna(0)
    )


def _with_role(clustered: DataFrame) -> DataFrame:
    role = "CASE WHEN is_core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END"
    return (
        clustered.selectExpr("*", f"{role} AS role")
        .drop("is_core")
        .fillna({"cluster": NOISE_LABEL})
    )


def _build_component_lookup_task(carry: list[str]) -> BlockTask:
    added_schema = StructType().add("pieces", ArrayType(LongType()))
    return BlockTask(
        partial(touched_pieces, carry=carry), carry, added_schema, max_copies=1
    )


def _collect_components_per_point(adjacency: DataFrame) -> DataFrame:
    """Aggregate to one row per point, with its distinct adjacent components from all blocks."""
    columns = [name for name in adjacency.columns if name != "pieces"]
    return materialize(
        aggregate(
            adjacency, columns, pieces="array_distinct(flatten(collect_list(pieces)))"
        )
    )


def _merge_local_components(adjacency: DataFrame) -> Stored:
    """Map each local component (``piece``) to its ``cluster``, omitting those whose id is already the cluster label.

    A core point connects all components adjacent to it.
    """
    linking_cores = adjacency.where("is_core AND size(pieces) > 1")
    edges = linking_cores.selectExpr(
        "get(pieces, 0) AS node", "explode(pieces) AS other"
    )
    return materialize_with_stats(connected_components(edges).toDF("piece", "cluster"))


def _with_lowest_cluster(adjacency: DataFrame, clusters: Stored) -> DataFrame:
    """Replace ``pieces`` with the lowest ``cluster`` that any of them belongs to. Only border points need a shuffle."""
    columns = [name for name in adjacency.columns if name != "pieces"]
    is_unambiguous = "(size(pieces) = 1 OR is_core)"

    def lookup_cluster(df: DataFrame, component_expr: str) -> DataFrame:
        joined = join_lookup(
            df.selectExpr(*columns, f"{component_expr} AS piece"),
            clusters,
            ["piece"],
            unique="id",
            how="left",
        )
        return joined.selectExpr(*columns, "coalesce(cluster, piece) AS cluster")

    unassigned = adjacency.where("size(pieces) = 0").selectExpr(
        *columns, "bigint(NULL) AS cluster"
    )
    assigned = lookup_cluster(adjacency.where(is_unambiguous), "get(pieces, 0)")
    candidates = lookup_cluster(
        adjacency.where(f"NOT {is_unambiguous}"), "explode(pieces)"
    )
    return unassigned.union(assigned).union(
        aggregate(candidates, columns, cluster="min(cluster)")
    )
