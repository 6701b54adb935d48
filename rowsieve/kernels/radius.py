"""Radius search over the reference points (``known``) in one block of a neighbour join.

Counting and clustering never materialize the neighbour pairs, so their memory use does not depend on data density.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rowsieve.kernels.batches import concat_chunks, build_list_array
from rowsieve.kernels.block import FLOAT_TOLERANCE, Block, BoxNode
from rowsieve.kernels.components import label_connected_components
from rowsieve.kernels.groups import iter_group_blocks

QUERIES_PER_STEP = 1 << 15
# A query can match the same component in many leaves. This many matches are buffered before deduplicating.
MAX_MATCHES = 1 << 18


def close_pairs(
    queries: pa.Table, known: pa.Table, *, carry: list[str], fetch: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per neighbour pair: the query's ``carry`` columns, the neighbour's ``fetch`` columns, ``dist``."""
    indexed_refs = known.set_column(
        known.column_names.index("id"), "id", pa.array(np.arange(known.num_rows))
    )
    radii = queries["radius"].to_numpy()

    def iter_pairs() -> Iterator[tuple[np.ndarray, ...]]:
        for rows, coords, block in iter_group_blocks(
            queries, indexed_refs, QUERIES_PER_STEP
        ):
            if block is None:
                continue
            radius = radii[rows]
            for leaf, query_idx in block.leaves_in_reach(coords, radius * radius):
                i, j = np.nonzero(
                    _within_radius_mask(block, coords, query_idx, radius, leaf)
                )
                yield rows[query_idx[i]], block.ids[leaf.rows[j]], block.exact(
                    coords, query_idx[i], leaf.rows[j]
                )

    column_names = [*carry, *(f"neighbor_{name}" for name in fetch), "dist"]
    for query_rows, ref_rows, sq_dists in concat_chunks(iter_pairs()):
        columns = (
            queries.select(carry).take(query_rows).columns
            + known.select(fetch).take(ref_rows).columns
        )
        yield from pa.table(
            [*columns, np.sqrt(sq_dists)], names=column_names
        ).to_batches()


def close_counts(
    queries: pa.Table, known: pa.Table, *, enough: float, carry: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``carry`` columns with its neighbour count ``n_near``. Counting stops early at ``enough``."""
    radii = queries["radius"].to_numpy()
    counts = np.zeros(queries.num_rows, dtype=np.int64)
    for rows, coords, block in iter_group_blocks(
        queries, known, QUERIES_PER_STEP, max_copies=1
    ):
        if block is not None:
            counts[rows] = _count(block, coords, radii[rows], enough)
    yield from queries.select(carry).append_column(
        "n_near", pa.array(counts)
    ).to_batches()


def touched_pieces(
    queries: pa.Table, known: pa.Table, *, carry: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``carry`` columns with ``pieces``, the local connected components within its radius.

    Two reference points in this block are connected if they are at most the radius apart, and each component is
    identified by its lowest id. All queries in a group must have the same radius.
    """
    ids = queries["id"].to_numpy()
    radii = queries["radius"].to_numpy()
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    cached_block = component_labels = None
    for rows, coords, block in iter_group_blocks(
        queries, known, QUERIES_PER_STEP, max_copies=1
    ):
        if block is None:
            continue
        if block is not cached_block:
            cached_block = block
            component_labels = _find_local_components(block, radii[rows[0]])
        # A query that is itself a reference point matches only its own component.
        ref_rows = np.minimum(block.ids.searchsorted(ids[rows]), len(block.ids) - 1)
        is_ref = (block.coords[:, ref_rows] == coords).all(axis=0)
        non_ref_rows = rows[~is_ref]
        query_idx, components = _touches(
            block,
            coords.compress(~is_ref, axis=1),
            radii[non_ref_rows],
            component_labels,
            np.full(len(non_ref_rows), -1),
        )
        matches += [
            (rows[is_ref], block.ids[component_labels[ref_rows[is_ref]]]),
            (non_ref_rows[query_idx], block.ids[components]),
        ]
    rows, component_ids = map(np.concatenate, zip(*matches))
    components = build_list_array(
        np.bincount(rows, minlength=queries.num_rows),
        component_ids[np.argsort(rows, kind="stable")],
    )
    yield from queries.select(carry).append_column("pieces", components).to_batches()


def clusters_of_whole_groups(
    points: pa.Table,
    known: pa.Table,
    *,
    min_samples: int,
    enough: float,
    carry: list[str],
) -> Iterator[pa.RecordBatch]:
    """Cluster groups contained entirely in this block. Yield ``carry``, ``n_near`` and final clusters as ``pieces``."""
    with_counts = pa.Table.from_batches(
        close_counts(points, known, enough=enough, carry=points.column_names)
    )
    core_points = with_counts.select(known.column_names).filter(
        with_counts["n_near"].to_numpy() >= min_samples
    )
    yield from touched_pieces(with_counts, core_points, carry=[*carry, "n_near"])


def _within_radius_mask(
    block: Block,
    queries: np.ndarray,
    rows: np.ndarray,
    radii: np.ndarray,
    leaf: BoxNode,
) -> np.ndarray:
    """Return a mask of the leaf's points within each selected query's radius. Borderline pairs use exact distances."""
    estimates, error = block.estimate(queries.take(rows, axis=1), leaf)
    sq_radii = radii[rows] ** 2
    in_range = estimates <= (sq_radii * (1 - FLOAT_TOLERANCE))[:, None]
    is_borderline = (
        estimates <= (sq_radii * (1 + FLOAT_TOLERANCE) + error)[:, None]
    ) ^ in_range
    if is_borderline.any():
        i, j = np.nonzero(is_borderline)
        in_range[i, j] = (
            np.sqrt(block.exact(queries, rows[i], leaf.rows[j])) <= radii[rows[i]]
        )
    return in_range


def _count(
    block: Block, queries: np.ndarray, radii: np.ndarray, enough: float
) -> np.ndarray:
    counts = np.zeros(len(radii))
    sq_radii = radii * radii

    def count_enclosed_node(node: BoxNode, rows: np.ndarray) -> np.ndarray:
        rows = rows[counts[rows] < enough]
        is_enclosed = block.encloses(queries.take(rows, axis=1), sq_radii[rows], node)
        if is_enclosed.any():
            counts[rows[is_enclosed]] += block.weights[node.rows].sum()
        return rows[~is_enclosed]

    for leaf, rows in block.leaves_in_reach(queries, sq_radii, count_enclosed_node):
        counts[rows] += (
            _within_radius_mask(block, queries, rows, radii, leaf)
            @ block.weights[leaf.rows]
        )
    return counts


def _find_local_components(block: Block, radius: float) -> np.ndarray:
    """Label each reference point with the index of the first point in its connected component.

    A first pass compares each point with a few others at increasing strides in leaf order, which merges nearly all
    points in dense regions. The full search then skips the largest component, whose edges are found from their other
    endpoints.
    """
    n_points = len(block.ids)
    leaf_order = np.concatenate([leaf.rows for leaf in block.leaves])
    strides = [
        3**power
        for power in range(len(leaf_order).bit_length())
        if power == 0 or 3**power < len(leaf_order)
    ]
    labels = np.arange(n_points)
    for stride in strides:
        unmerged_idx = np.flatnonzero(
            labels[leaf_order[:-stride]] != labels[leaf_order[stride:]]
        )
        src = leaf_order[unmerged_idx]
        dst = leaf_order[unmerged_idx + stride]
        in_range = np.sqrt(block.exact(block.coords, src, dst)) <= radius
        labels = label_connected_components(
            n_points, labels[src[in_range]], labels[dst[in_range]]
        )[labels]
    remaining = leaf_order[labels[leaf_order] != np.bincount(labels).argmax()]
    query_idx, neighbor_labels = _touches(
        block,
        block.coords.take(remaining, axis=1),
        np.full(len(remaining), radius),
        labels,
        labels[remaining],
    )
    final_labels = label_connected_components(
        n_points, labels[remaining[query_idx]], neighbor_labels
    )[labels]
    return final_labels[block.stand_in]


def _touches(
    block: Block,
    queries: np.ndarray,
    radii: np.ndarray,
    component_labels: np.ndarray,
    last_matched: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (query, component) pairs within the radius.

    Each query skips nodes that contain only its ``last_matched`` component.
    """

    def skip_matched_component(node: BoxNode, rows: np.ndarray) -> np.ndarray:
        components = component_labels[node.rows]
        return (
            rows[last_matched[rows] != components[0]]
            if (components == components[0]).all()
            else rows
        )

    pair_keys, n_matches = [np.empty(0, np.int64)], 0
    for leaf, rows in block.leaves_in_reach(
        queries, radii * radii, skip_matched_component
    ):
        order = np.argsort(component_labels[leaf.rows])
        components, starts = np.unique(
            component_labels[leaf.rows[order]], return_index=True
        )
        in_range = _within_radius_mask(block, queries, rows, radii, leaf)
        i, j = np.nonzero(np.logical_or.reduceat(in_range[:, order], starts, axis=1))
        pair_keys.append(rows[i] * len(component_labels) + components[j])
        last_matched[rows[i]] = components[j]
        n_matches += len(i)
        if n_matches > max(MAX_MATCHES, len(pair_keys[0])):
            pair_keys = [np.unique(np.concatenate(pair_keys))]
            n_matches = 0
    return np.divmod(np.unique(np.concatenate(pair_keys)), len(component_labels))
