"""Local outlier factor (Breunig, Kriegel, Ng and Sander, SIGMOD 2000), computed over exactly k neighbours.

A point's local reachability density ``lrd`` is the inverse of its mean reachability distance. Its ``lof`` is the mean
density of its neighbours divided by its own: about 1 for an inlier, and higher for an outlier. A point with k or more
duplicates has infinite density and a LOF of 1. Any other point with such a neighbour has an infinite LOF.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.distances import reachability_distance
from rowsieve.kernels.batches import (
    flat,
    list_lengths,
    build_list_array,
    batches_to_tables,
)
from rowsieve.operators.approx_neighbors import approx_knn_join
from rowsieve.operators.neighbors import explode_edges, knn_join, knn_lookup
from rowsieve.operators.rows import RANKING_DECIMALS, top_outliers
from rowsieve.plans import limits
from rowsieve.plans.joins import LookupJoin
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import Stored, materialize, materialize_with_stats

# Approximate number of graph edges that a task holds in memory (per block) and processes at once (per step).
EDGES_PER_BLOCK = 1 << 20
EDGES_PER_STEP = 1 << 16


def lof_scores(points: DataFrame | PointIndex, k: int = 20) -> DataFrame:
    """Compute ``kdist``, ``lrd`` and ``lof`` per point. Only edges near a cell boundary are stored and shuffled."""
    index = PointIndex.of(points)
    index.require_rows(k + 1)
    if index.is_broadcast:
        return lof_from_graph(materialize_with_stats(knn_join(index, k)), k)
    return _select_scores(
        _add_outer_edges(
            materialize_with_stats(sum_inner_edges(knn_join(index, k), [k])), [k]
        ),
        k,
        carry=(),
    )


def approx_lof_scores(
    points: DataFrame, k: int = 20, **search_options: float
) -> DataFrame:
    """Approximate ``lof_scores`` using ``approx_knn_join``, which receives ``search_options``."""
    stored = materialize_with_stats(points)
    PointIndex(stored).require_rows(k + 1)
    return lof_from_graph(approx_knn_join(stored, k, **search_options), k)


def lof_outliers(
    points: DataFrame | PointIndex,
    k: int = 20,
    n: int = 10,
    *,
    include_self: bool = False,
) -> DataFrame:
    """Return the top ``n`` points by LOF as ``id``, ``lof`` and ``outlier_rank``.

    With ``include_self``, a point counts as one of its own ``k`` neighbours. Its density is then included in the mean,
    which moves the LOF over the other k - 1 neighbours slightly towards 1.
    """
    scores = lof_scores(points, k - include_self)
    lof = f"(1 + {k - 1} * lof) / {k}" if include_self else "lof"
    return top_outliers(
        scores.selectExpr("id", f"{lof} AS lof"), "lof", n, decimals=RANKING_DECIMALS
    )


def lof_outliers_per_group(
    points: DataFrame, k: int, n: int, min_rows: int
) -> DataFrame:
    """Return each group's top ``n`` by LOF. Small groups use all their points; those under ``min_rows`` are skipped."""
    graph = materialize_with_stats(
        knn_join(points, max(k, min_rows - 1)).where(
            f"size(sq_dists) >= {max(min_rows - 1, 1)}"
        )
    )
    scores = lof_from_graph(graph, k, carry=["group_key"]).select(
        "group_key", "id", "lof"
    )
    return top_outliers(scores, "lof", n, per=["group_key"], decimals=RANKING_DECIMALS)


def lof_over_range(points: DataFrame | PointIndex, ks: Sequence[int]) -> DataFrame:
    """Compute each point's ``lofs`` array, with one score per k, using a single search and one set of joins."""
    index = PointIndex.of(points)
    index.require_rows(max(ks) + 1)
    return multi_k_lof_from_graph(materialize_with_stats(knn_join(index, max(ks))), ks)


def multi_k_lof_from_graph(graph: Stored, ks: Sequence[int]) -> DataFrame:
    """Compute each point's ``lofs`` array, with one score per k, from a materialized neighbour graph."""
    return _compute_graph_densities(graph, ks, carry=()).selectExpr(
        "id", f"array({', '.join(map(_lof_expr, ks))}) AS lofs"
    )


def lof_from_graph(graph: Stored, k: int, carry: Sequence[str] = ()) -> DataFrame:
    """Compute ``kdist``, ``lrd`` and ``lof`` from each point's first ``k`` neighbours in a materialized graph."""
    return _select_scores(_compute_graph_densities(graph, [k], carry), k, carry)


def lof_of_new_points(
    queries: DataFrame, known: DataFrame | PointIndex, k: int = 20
) -> DataFrame:
    """Compute each query's ``kdist``, ``lrd`` and ``lof`` against the known points, without affecting their scores."""
    index = PointIndex.of(known)
    index.require_rows(k + 1)
    graph = materialize_with_stats(knn_join(index, k))
    densities = aggregate(
        _with_neighbor_kdists(_edges_with_self_loops(graph, ()), graph, [k]),
        ["id"],
        **_kdist_agg(k),
        **_lrd_agg(k),
    )
    query_edges = by_neighbor(explode_edges(materialize(knn_lookup(queries, index, k))))
    joined = attach_neighbor_values(query_edges, densities, graph.n_rows)
    return _select_scores(
        aggregate(
            joined, ["id"], **_kdist_agg(k), **_lrd_agg(k), **_neighbor_lrd_agg(k)
        ),
        k,
        carry=(),
    )


def attach_neighbor_values(
    edge_join: LookupJoin, values: DataFrame, n_values: int
) -> DataFrame:
    """Join the numeric columns of ``values`` to the edges on ``neighbor_id``, naming them ``neighbor_<column>``."""
    renamed = values.toDF(*(f"neighbor_{name}" for name in values.columns))
    return edge_join.to(renamed, n_bytes=n_values * 8 * (len(values.columns) + 1))


def by_neighbor(edge_rows: DataFrame) -> LookupJoin:
    """Prepare edges for joins on ``neighbor_id``, a key that hub points can skew heavily in high dimensions."""
    return LookupJoin(edge_rows, ["neighbor_id"], unique="id")


def sum_inner_edges(
    graph: DataFrame, ks: Sequence[int] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate the edges that each task can resolve locally, given graph rows that arrive grouped by cell.

    An edge is *inner* if the neighbour's density can be computed locally: all of that neighbour's own neighbours are
    in the same block or are its duplicates. For each k, the result has each point's ``kdist_<k>`` and its partial sums
    over inner edges: ``reach_<k>`` for reachability distances and ``around_<k>`` for neighbour densities. The remaining
    *outer* edges are listed in ``ranks``, ``neighbor_ids`` and ``dists``.
    Without ``ks``, k defaults to the length of the longest neighbour list.
    """
    ks = ks or [graph.selectExpr("max(size(sq_dists))").first()[0] or 1]
    rows_per_block = min(
        limits.max_task_rows(graph.sparkSession), EDGES_PER_BLOCK // max(ks)
    )
    passthrough_columns = ["id", *carry]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batches_to_tables(batches, rows_per_block):
            yield from _compute_inner_sums(block, ks, passthrough_columns)

    sums_ddl = ", ".join(
        f"kdist_{k} double, reach_{k} double, around_{k} double" for k in ks
    )
    outer_edges_ddl = (
        "ranks array<int>, neighbor_ids array<bigint>, dists array<double>"
    )
    schema = f"{graph.select(passthrough_columns).schema.toNullable().toDDL()}, degree bigint, {sums_ddl}, {outer_edges_ddl}"
    slice_exprs = (
        f"slice({name}, 1, {max(ks)}) AS {name}"
        for name in ("neighbor_ids", "sq_dists")
    )
    return graph.selectExpr(*passthrough_columns, *slice_exprs).mapInArrow(
        aggregate_partition, schema
    )


class _BlockEdges:
    """The edges of a batch of points. ``rows`` holds each neighbour's row index in the block, or -1 if absent."""

    def __init__(self, points: pa.RecordBatch, rows: np.ndarray):
        self.points, self.rows = points, rows
        self.degrees = list_lengths(points["sq_dists"])
        self.dists = np.sqrt(flat(points["sq_dists"]))
        self.owners = np.repeat(np.arange(points.num_rows), self.degrees)
        offsets = np.cumsum(self.degrees) - self.degrees
        self.ranks = (np.arange(1, len(rows) + 1) - offsets[self.owners]).astype(
            np.int32
        )
        self.is_needed = (self.total(self.dists > 0) > 0)[self.owners]

    def total(self, mask: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Count each point's edges selected by ``mask``, or sum their ``values`` if given."""
        return np.bincount(
            self.owners[mask],
            None if values is None else values[mask],
            len(self.degrees),
        )

    def kdists(self, k: int) -> np.ndarray:
        return self.total(
            self.ranks == np.minimum(self.degrees, k)[self.owners], self.dists
        )

    def reach(self, mask: np.ndarray, kdists: np.ndarray) -> np.ndarray:
        return self.total(mask, np.maximum(self.dists, kdists[self.rows]))

    def densities(self, k: int, kdists: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return 1 / (
                self.reach(self.is_needed & (self.ranks <= k), kdists)
                / np.minimum(self.degrees, k)
            )


def _compute_inner_sums(
    block: pa.Table, ks: Sequence[int], kept: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``sum_inner_edges`` output for one block.

    Makes three batched passes over the edges to compute the k-distances, the densities and the sums. A point whose
    neighbours are all duplicates of it can be scored without any edges.
    """
    neighbor_indices = pc.index_in(
        pc.list_flatten(block["neighbor_ids"]), block["id"]
    ).fill_null(-1)

    def iter_edge_batches() -> Iterator[tuple[slice, _BlockEdges]]:
        point_offset = edge_offset = 0
        for points in block.to_batches(max(EDGES_PER_STEP // max(ks), 1)):
            indices = np.asarray(
                neighbor_indices.slice(
                    edge_offset, list_lengths(points["neighbor_ids"]).sum()
                ),
                dtype=np.int64,
            )
            yield slice(point_offset, point_offset + points.num_rows), _BlockEdges(
                points, indices
            )
            point_offset = point_offset + points.num_rows
            edge_offset = edge_offset + len(indices)

    has_density = np.empty(block.num_rows, dtype=bool)
    kdists, densities = np.empty((2, len(ks), block.num_rows))
    for row_slice, edges in iter_edge_batches():
        has_density[row_slice] = edges.total(edges.is_needed & (edges.rows < 0)) == 0
        kdists[:, row_slice] = [edges.kdists(k) for k in ks]
    for row_slice, edges in iter_edge_batches():
        densities[:, row_slice] = [
            edges.densities(k, kdist) for k, kdist in zip(ks, kdists)
        ]
    for row_slice, edges in iter_edge_batches():
        is_inner = edges.is_needed & (edges.rows >= 0) & has_density[edges.rows]
        columns = {name: edges.points[name] for name in kept} | {
            "degree": edges.degrees
        }
        for k, kdist, density in zip(ks, kdists, densities):
            is_summed = is_inner & (edges.ranks <= k)
            reach_sum = edges.reach(is_summed, kdist)
            density_sum = edges.total(is_summed, density[edges.rows])
            sums = {
                "kdist": kdist[row_slice],
                "reach": reach_sum,
                "around": density_sum,
            }
            columns |= {
                f"{name}_{k}": values.astype(float) for name, values in sums.items()
            }
        is_outer = edges.is_needed & ~is_inner
        edge_arrays = {
            "ranks": edges.ranks,
            "neighbor_ids": flat(edges.points["neighbor_ids"]),
            "dists": edges.dists,
        }
        columns |= {
            name: build_list_array(edges.total(is_outer), values[is_outer])
            for name, values in edge_arrays.items()
        }
        yield pa.record_batch(columns)


def _add_outer_edges(sums: Stored, ks: Sequence[int]) -> DataFrame:
    """Complete the partial sums from ``sum_inner_edges`` with two joins that share one shuffle of the outer edges."""
    points = sums.rows.where("id IS NOT NULL")
    unresolved = points.where("size(ranks) > 0")
    edge_aliases = "(neighbor_rank, neighbor_id, dist)"
    outer_edges = by_neighbor(
        unresolved.selectExpr(
            "id", f"inline(arrays_zip(ranks, neighbor_ids, dists)) AS {edge_aliases}"
        )
    )

    def with_column_per_k(
        rows: DataFrame, prefix: str, build_expr: Callable[[int], str]
    ) -> DataFrame:
        return rows.withColumns({f"{prefix}_{k}": F.expr(build_expr(k)) for k in ks})

    def with_densities(rows: DataFrame) -> DataFrame:
        density_template = (
            "coalesce(try_divide(1, reach_{0} / least(degree, {0})), double('inf'))"
        )
        return with_column_per_k(rows, "lrd", density_template.format)

    def add_outer_sums(
        rows: DataFrame,
        sum_prefix: str,
        term_template: str,
        neighbors: DataFrame,
        value_prefix: str,
    ) -> DataFrame:
        terms = attach_neighbor_values(
            outer_edges,
            neighbors.select("id", *(f"{value_prefix}_{k}" for k in ks)),
            sums.n_rows,
        )
        outer_aggs = {
            f"rest_{k}": f"sum({term_template.format(k)}) {_first_k_filter(k)}"
            for k in ks
        }
        joined = rows.join(aggregate(terms, ["id"], **outer_aggs), "id", "left")
        return with_column_per_k(
            joined, sum_prefix, lambda k: f"{sum_prefix}_{k} + coalesce(rest_{k}, 0)"
        ).drop(*outer_aggs)

    resolved = with_densities(points.where("size(ranks) = 0"))
    reach_template = reachability_distance("dist", "neighbor_kdist_{}")
    with_lrd = with_densities(
        add_outer_sums(unresolved, "reach", reach_template, points, "kdist")
    )
    with_lrd_sums = add_outer_sums(
        with_lrd, "around", "neighbor_lrd_{}", resolved.unionByName(with_lrd), "lrd"
    )
    return with_column_per_k(
        resolved.unionByName(with_lrd_sums),
        "around",
        lambda k: f"around_{k} / least(degree, {k})",
    )


def _edges_with_self_loops(graph: Stored, carry: Sequence[str]) -> LookupJoin:
    """Explode the graph into edges, adding a rank-0 self-loop so the same joins also fetch each point's own values.

    If all of a point's neighbours are its duplicates, one more self-loop replaces them and gives the same scores.
    """
    neighbor_ids_expr = "IF(element_at(sq_dists, -1) = 0, array(id, id), array_prepend(neighbor_ids, id))"
    # Filter explicitly: Spark would infer this for only one of the two joins, which prevents shuffle reuse.
    neighbor_lists = graph.rows.where("id IS NOT NULL")
    exploded = neighbor_lists.selectExpr(
        "id",
        *carry,
        "sq_dists",
        f"posexplode({neighbor_ids_expr}) AS (neighbor_rank, neighbor_id)",
    )
    dist = "sqrt(get(sq_dists, neighbor_rank - 1)) AS dist"
    return by_neighbor(
        exploded.selectExpr("id", *carry, "neighbor_rank", "neighbor_id", dist)
    )


def _compute_graph_densities(
    graph: Stored, ks: Sequence[int], carry: Sequence[str]
) -> DataFrame:
    """Compute densities, broadcasting the neighbour values if they fit and otherwise shuffling only the outer edges."""
    ks = sorted(set(ks))
    if not limits.fits_broadcast(
        graph.rows.sparkSession, graph.n_rows * 8 * (len(ks) + 2)
    ):
        return _add_outer_edges(
            materialize_with_stats(sum_inner_edges(graph.rows, ks, carry)), ks
        )
    edges = _edges_with_self_loops(graph, carry)
    density_aggs = {}
    lof_aggs = {}
    for k in ks:
        density_aggs |= _lrd_agg(k)
        lof_aggs |= (
            _kdist_agg(k)
            | _neighbor_lrd_agg(k)
            | {f"lrd_{k}": f"max(IF(neighbor_rank = 0, neighbor_lrd_{k}, NULL))"}
        )
    densities = aggregate(
        _with_neighbor_kdists(edges, graph, ks), ["id", *carry], **density_aggs
    ).drop(*carry)
    return aggregate(
        attach_neighbor_values(edges, densities, graph.n_rows),
        ["id", *carry],
        **lof_aggs,
    )


def _with_neighbor_kdists(
    edge_join: LookupJoin, graph: Stored, ks: Sequence[int]
) -> DataFrame:
    kdist_exprs = {
        f"sqrt(sq_dists[least({k}, size(sq_dists)) - 1]) AS kdist_{k}" for k in ks
    }
    return attach_neighbor_values(
        edge_join, graph.rows.selectExpr("id", *sorted(kdist_exprs)), graph.n_rows
    )


def _first_k_filter(k: int) -> str:
    return f"FILTER (WHERE dist IS NOT NULL AND neighbor_rank <= {k})"


def _kdist_agg(k: int) -> dict[str, str]:
    return {f"kdist_{k}": f"max(dist) {_first_k_filter(k)}"}


def _lrd_agg(k: int) -> dict[str, str]:
    mean_reach = f"avg({reachability_distance('dist', f'neighbor_kdist_{k}')}) {_first_k_filter(k)}"
    return {f"lrd_{k}": f"coalesce(try_divide(1, {mean_reach}), double('inf'))"}


def _neighbor_lrd_agg(k: int) -> dict[str, str]:
    return {f"around_{k}": f"avg(neighbor_lrd_{k}) {_first_k_filter(k)}"}


def _lof_expr(k: int) -> str:
    return f"IF(lrd_{k} = double('inf'), 1D, coalesce(try_divide(around_{k}, lrd_{k}), double('inf')))"


def _select_scores(densities: DataFrame, k: int, carry: Sequence[str]) -> DataFrame:
    return densities.selectExpr(
        "id", *carry, f"kdist_{k} AS kdist", f"lrd_{k} AS lrd", f"{_lof_expr(k)} AS lof"
    )
