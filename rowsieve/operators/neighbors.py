"""Exact k-nearest-neighbour joins.

The result is a *graph*: one row per query with its ``id``, its ``neighbor_ids`` and their squared distances
``sq_dists``, ordered by distance and then by id. A list is shorter than k only if fewer than k points are available.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from rowsieve.functions import sql
from rowsieve.kernels import nearest
from rowsieve.kernels.batches import flat, list_lengths
from rowsieve.kernels.block import FLOAT_TOLERANCE
from rowsieve.kernels.nearest import Exclusion
from rowsieve.plans.blocks import BlockTask
from rowsieve.plans.partitioning import get_spatial_columns
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate, evaluate_once, top_n_per_group
from rowsieve.plans.storage import materialize

_NEIGHBOR_LIST_FIELDS = {
    "neighbor_ids": ArrayType(LongType()),
    "sq_dists": ArrayType(DoubleType()),
}


def knn_join(
    points: DataFrame | PointIndex,
    k: int,
    *,
    carry: Sequence[str] = (),
    with_ids: bool = True,
    keep: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, excluding itself. Duplicates count as neighbours at distance 0."""
    index = PointIndex.of(points)
    return knn_lookup(
        index.points,
        index,
        k,
        exclude="self",
        carry=carry,
        with_ids=with_ids,
        keep=keep,
        stored=stored,
    )


def knn_lookup(
    queries: DataFrame,
    known: DataFrame | PointIndex,
    k: int,
    *,
    exclude: Exclusion = "nothing",
    carry: Sequence[str] = (),
    within: float = math.inf,
    with_ids: bool = True,
    keep: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Find the ``k`` nearest known points for each query.

    Args:
        queries: Query points. NaN features are ignored. An optional ``reach`` column gives a precomputed upper
            bound on each query's squared distances.
        exclude: Skip the known point with the query's id and coordinates ("self"), or all its duplicates ("copies").
        carry: Query columns to pass through in addition to ``id`` and ``group_key``.
        within: Search radius. Points beyond it may be omitted.
        with_ids: Whether to return ``neighbor_ids`` as well as ``sq_dists``.
        keep: Aliased SQL expressions over the neighbour lists, returned instead of the lists. Full lists are then
            materialized only for queries that have more cells to search.
        stored: Whether to materialize the result so that it is cheap to reread. Rows already materialized during
            the search are not written again.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    index = PointIndex.of(known)
    limit = within * within * (1 + FLOAT_TOLERANCE)
    passthrough_columns = list(dict.fromkeys([*_keys(queries), *carry]))
    list_schema = StructType(
        [
            StructField(name, data_type)
            for name, data_type in _NEIGHBOR_LIST_FIELDS.items()
            if with_ids or name == "sq_dists"
        ]
    )
    search = partial(
        nearest.neighbor_lists, k=k, exclude=exclude, limit=limit, with_ids=with_ids
    )

    def build_task(columns: list[str]) -> BlockTask:
        return BlockTask(
            partial(search, carry=columns), columns, list_schema, max_copies=k + 1
        )

    output_exprs = [*map(sql.quote, passthrough_columns), *(keep or list_schema.names)]
    finalize = materialize if stored else lambda df: df
    if index.is_broadcast:
        return finalize(
            index.join_near(
                queries, sql.double(limit), build_task(passthrough_columns)
            ).selectExpr(output_exprs)
        )
    if queries is index.points and index.has_small_groups:
        graph = finalize(
            index.join_small_groups(build_task(passthrough_columns)).selectExpr(
                output_exprs
            )
        )
        large_groups = index.large_groups
        options = {
            "exclude": exclude,
            "carry": carry,
            "within": within,
            "with_ids": with_ids,
            "keep": keep,
        }
        return (
            graph.unionByName(
                knn_lookup(
                    large_groups.points, large_groups, k, stored=stored, **options
                )
            )
            if large_groups
            else graph
        )
    if "reach" in queries.columns and len(index.partitioner.outer_rings) <= 1:
        return finalize(
            merge_neighbor_lists(
                index.join_near(queries, "reach", build_task(passthrough_columns)), k
            ).selectExpr(output_exprs)
        )
    return _expanding_ring_search(
        queries,
        index,
        build_task,
        passthrough_columns,
        k,
        limit,
        output_exprs,
        finalize,
    )


def local_knn_lists(index: PointIndex, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within each block of its home cells, excluding itself."""
    search = partial(nearest.neighbor_lists, k=k, exclude="self", carry=["id"])
    list_schema = StructType(
        [
            StructField(name, data_type)
            for name, data_type in _NEIGHBOR_LIST_FIELDS.items()
        ]
    )
    return index.join_home(
        index.points, BlockTask(search, ["id"], list_schema, max_copies=k + 1)
    )


def with_kdistance_bounds(
    queries: DataFrame, index: PointIndex, k: int, exclude: Exclusion
) -> DataFrame:
    """Add ``reach``, an upper bound on each query's squared k-distance computed from a few points in its home cell."""
    compute_bounds = partial(
        nearest.upper_bounds, k=k, exclude=exclude, carry=queries.columns
    )
    task = BlockTask(
        compute_bounds,
        queries.columns,
        StructType().add("reach", DoubleType()),
        max_copies=k + 1,
    )
    bounds = index.join_home(queries, task)
    return (
        aggregate(bounds, queries.columns, reach="min(reach)")
        if index.has_shards(task)
        else bounds
    )


def explode_edges(graph: DataFrame) -> DataFrame:
    """Explode a graph into one row per edge: ``id``, 1-based ``neighbor_rank``, ``neighbor_id`` and ``dist``."""
    exploded = graph.selectExpr(
        "id", "sq_dists", "posexplode(neighbor_ids) AS (place, neighbor_id)"
    )
    return exploded.selectExpr(
        "id",
        "place + 1 AS neighbor_rank",
        "neighbor_id",
        "sqrt(sq_dists[place]) AS dist",
    )


def rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` nearest candidate pairs ``(id, neighbor_id, dist)`` per id, with a 1-based ``neighbor_rank``."""
    return top_n_per_group(pairs, ["id"], "dist, neighbor_id", k, "neighbor_rank")


def merge_graphs(first: DataFrame, second: DataFrame, k: int) -> DataFrame:
    """Merge two graphs built on disjoint sets of known points, keeping each query's ``k`` nearest neighbours."""
    return merge_neighbor_lists(
        first.unionByName(second.where("size(sq_dists) > 0"), allowMissingColumns=True),
        k,
    )


def merge_neighbor_lists(
    partial_lists: DataFrame, k: int, *, overlapping: bool = False
) -> DataFrame:
    """Merge each query's per-block lists. Set ``overlapping`` to deduplicate neighbours found in several blocks."""
    keys = _keys(partial_lists)
    list_columns = [
        name for name in _NEIGHBOR_LIST_FIELDS if name in partial_lists.columns
    ]
    passthrough_aggs = {
        name: f"any_value({name}, true)"
        for name in partial_lists.columns
        if name not in (*keys, *list_columns)
    }
    grouped = aggregate(
        partial_lists,
        keys,
        **passthrough_aggs,
        parts=f"collect_list(struct({', '.join(list_columns)}))",
    )
    flattened = grouped.selectExpr(
        *keys,
        *passthrough_aggs,
        *(f"flatten(parts.{name}) AS {name}" for name in list_columns),
    )
    if "neighbor_ids" not in list_columns:
        return flattened.selectExpr(
            *keys, *passthrough_aggs, f"slice(sort_array(sq_dists), 1, {k}) AS sq_dists"
        )
    pairs_expr = "sort_array(arrays_zip(sq_dists, neighbor_ids))"
    if overlapping:
        flattened = evaluate_once(flattened, "pairs", pairs_expr)
        pairs_expr = "filter(pairs, (pair, i) -> NOT pair.neighbor_ids <=> get(pairs, i - 1).neighbor_ids)"
    top_k = evaluate_once(flattened, "best", f"slice({pairs_expr}, 1, {k})")
    return top_k.select(*keys, *passthrough_aggs, "best.neighbor_ids", "best.sq_dists")


def _expanding_ring_search(
    queries: DataFrame,
    index: PointIndex,
    build_task: Callable[[list[str]], BlockTask],
    carry: list[str],
    k: int,
    limit: float,
    output_exprs: list[str],
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Search each query's home cell to bound its k-distance, then search the other cells within that bound.

    Nearer rings of cells are searched first and tighten the bound for farther ones. A query with no cells to search is
    not shuffled again, and after the last ring only its ``output_exprs``, a list of SQL expressions, are materialized.
    The results of all other queries are passed to ``finalize``.
    """
    reach_columns = ["reach"] if "reach" in queries.columns else []
    home_task = build_task(
        list(dict.fromkeys([*carry, *get_spatial_columns(queries), *reach_columns]))
    )
    rings = index.partitioner.outer_rings
    has_shards = index.has_shards(home_task)
    if rings and not has_shards:
        home_task = _with_routing(
            home_task, index.partitioner.router(rings[0]), k, limit
        )
    graph = index.join_home(queries, home_task)
    if has_shards:
        graph = merge_neighbor_lists(graph, k)
    for ring in rings:
        if ring == rings[0] and not has_shards:
            routes = graph.drop("reach").withColumnRenamed("_bound", "reach")
            graph = graph.drop("_bound", "cells")
        else:
            bounded = graph.withColumn(
                "reach",
                F.coalesce(F.get("sq_dists", k - 1), *reach_columns, F.lit(limit)),
            )
            routes = index.partitioner.with_cells_in_reach(bounded, "reach", ring)
        columns = (
            output_exprs if ring == rings[-1] else [*map(sql.quote, graph.columns)]
        )
        pending_columns = (
            sql.quote(name) for name in routes.columns if name != "cells"
        )
        routes = routes.selectExpr(
            "cells",
            f"IF(size(cells) = 0, struct({', '.join(columns)}), NULL) AS _settled",
            *(
                f"IF(size(cells) > 0, {name}, NULL) AS {name}"
                for name in pending_columns
            ),
        )
        routed, ring_neighbors = index.join_cells(
            routes,
            build_task(_keys(queries)),
            leave_out=[*_NEIGHBOR_LIST_FIELDS, "_settled"],
        )
        resolved = routed.where("size(cells) = 0").select("_settled.*")
        unresolved = routed.where("size(cells) > 0").select(*graph.columns)
        merged = merge_graphs(unresolved, ring_neighbors, k).selectExpr(columns)
        graph = resolved.unionByName(finalize(merged) if ring == rings[-1] else merged)
    return graph if rings else finalize(graph.selectExpr(output_exprs))


def _with_routing(
    search_task: BlockTask, router: Callable, k: int, limit: float
) -> BlockTask:
    """Extend a search to add each query's squared ``_bound`` and the ``cells`` within it, saving a Python worker."""

    def search_and_route(
        queries: pa.Table, known: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in search_task(queries, known):
            lengths = list_lengths(batch["sq_dists"])
            bounds = np.full(batch.num_rows, limit)
            if "reach" in batch.column_names:
                bounds[:] = batch["reach"].fill_null(limit)
            bounds[lengths == k] = flat(batch["sq_dists"])[
                np.cumsum(lengths)[lengths == k] - 1
            ]
            cells = router(pa.table(batch), bounds)
            yield batch.append_column("_bound", pa.array(bounds)).append_column(
                "cells", cells
            )

    added_schema = (
        StructType([*search_task.adds])
        .add("_bound", DoubleType())
        .add("cells", ArrayType(IntegerType()))
    )
    return replace(search_task, run=search_and_route, adds=added_schema)


def _keys(queries: DataFrame) -> list[str]:
    return [name for name in ("id", "group_key") if name in queries.columns]
