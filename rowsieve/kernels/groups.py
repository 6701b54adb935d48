"""Matching a task's queries with the reference points (``known``) that have the same group key."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rowsieve.kernels.batches import PointBatch
from rowsieve.kernels.block import Block

# Number of queries routed to their leaves at once.
QUERIES_PER_LOOKUP = 1 << 15


def iter_group_blocks(
    queries: pa.Table,
    known: pa.Table,
    chunk_size: int,
    *,
    min_leaf_size: int = 0,
    max_copies: int | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray | None, Block | None]]:
    """Yield ``(rows, coords, block)`` for chunks of up to ``chunk_size`` nearby queries from the same group.

    A group with no reference points is yielded as a single ``(rows, None, None)``.
    """
    query_points = PointBatch(queries, known)
    ref_points = PointBatch(known, known)
    ref_rows_by_group = ref_points.rows_by_group()
    ids = known["id"].to_numpy()
    weights = (
        known["weight"].to_numpy()
        if "weight" in known.column_names
        else np.ones(len(ids))
    )
    for group, rows in query_points.rows_by_group().items():
        ref_rows = ref_rows_by_group.get(group)
        if ref_rows is None:
            yield rows, None, None
            continue
        n_axes = sum(query_points.shape(rows))
        ref_rows = ref_rows[np.argsort(ids[ref_rows])]
        known_coords = ref_points.matrix(ref_rows)
        if len(known_coords) != n_axes:
            raise ValueError(
                f"queries have {n_axes} coordinates, but known points have {len(known_coords)}"
            )
        # Bounding boxes prune less in high dimensions, where fewer, larger matrix products are cheaper.
        leaf_size = max(min_leaf_size, 128 if n_axes <= 8 else 256)
        n_features = int(ref_points.n_features[ref_rows[0]])
        block = Block(
            ids[ref_rows],
            known_coords,
            weights[ref_rows],
            n_features,
            leaf_size,
            max_copies,
        )
        if len(rows) <= chunk_size:
            yield rows, query_points.matrix(rows), block
            continue
        for chunk_rows in np.array_split(
            _sort_by_leaf(query_points, rows, block), -(-len(rows) // chunk_size)
        ):
            yield chunk_rows, query_points.matrix(chunk_rows), block


def _sort_by_leaf(queries: PointBatch, rows: np.ndarray, block: Block) -> np.ndarray:
    """Sort rows by the leaf they fall in, without materializing their full coordinate matrix."""
    leaf_to_id = {leaf: idx for idx, leaf in enumerate(block.leaves)}
    leaf_ids = np.empty(len(rows), dtype=np.int32)
    for start in range(0, len(rows), QUERIES_PER_LOOKUP):
        for leaf, query_idx in block.nearby_leaves(
            queries.matrix(rows[start : start + QUERIES_PER_LOOKUP]), 0
        ):
            leaf_ids[start + query_idx] = leaf_to_id[leaf]
    return rows[np.argsort(leaf_ids, kind="stable")]
