"""A k-d tree over one task's reference points, whose bounding boxes prune most pairwise comparisons.

Coordinates are matrices of shape ``(n_axes, n_points)``. The first ``n_features`` axes are numeric, and the
rest hold label codes. NaN in a query marks a missing value, and that axis is ignored.
"""

from collections.abc import Callable, Iterator

import numpy as np

# Two different labels differ in two one-hot indicators, which adds 2 to the squared distance.
LABEL_MISMATCH_COST = 2.0
# Relative floating-point tolerance, applied wherever a bound is used to skip a pair.
FLOAT_TOLERANCE = 1e-9
# Maximum size of a distance matrix computed at once, chosen to fit in the CPU cache.
MAX_MATRIX_ENTRIES = 1 << 17


def find_widest_split(
    coords: np.ndarray, extent: np.ndarray, n_features: int
) -> tuple[int, float] | None:
    """Return the axis and threshold of a median split on the widest axis, or None if all points are equal.

    Width is measured as a trimmed range, since a few outliers can give an uninformative axis the largest ``extent``.
    """
    if not extent.any():
        return None
    sample = np.sort(coords[:, :: -(-coords.shape[1] // 128)], axis=1)
    n_trimmed = sample.shape[1] // 10
    trimmed_range = sample[:, -1 - n_trimmed] - sample[:, n_trimmed]
    width = trimmed_range if trimmed_range.any() else extent
    axis = int(
        np.argmax(
            np.concatenate(
                [
                    width[:n_features],
                    np.minimum(width[n_features:], LABEL_MISMATCH_COST**0.5),
                ]
            )
        )
    )
    return axis, median_split_threshold(coords[axis])


def median_split_threshold(values: np.ndarray) -> float:
    """Return a threshold near the median that leaves neither side empty. The values must not all be equal."""
    sorted_values = np.sort(values)
    median = sorted_values[len(sorted_values) // 2]
    candidates = (
        sorted_values.searchsorted(median, "left"),
        sorted_values.searchsorted(median, "right"),
    )
    split_idx = min(candidates, key=lambda idx: abs(2 * idx - len(sorted_values)))
    midpoint = sorted_values[split_idx - 1] / 2 + sorted_values[split_idx] / 2
    return float(
        midpoint
        if midpoint > sorted_values[split_idx - 1]
        else sorted_values[split_idx]
    )


class BoxNode:
    """A k-d tree node with the bounding box of its points and, unless it is a leaf, two children in ``halves``."""

    def __init__(self, rows: np.ndarray, coords: np.ndarray):
        self.rows = rows
        self.low = coords.min(axis=1, keepdims=True)
        self.high = coords.max(axis=1, keepdims=True)
        self.split: tuple[int, float] | None = None
        self.halves: list[BoxNode] = []


class Block:
    """A k-d tree of reference points, which must be sorted by ascending id.

    If ``max_copies`` is set, an oversized leaf of duplicate points keeps only that many, those with the lowest ids.
    The first is the representative (``stand_in``) of the dropped duplicates, and their weights are added to its own.
    """

    def __init__(
        self,
        ids: np.ndarray,
        coords: np.ndarray,
        weights: np.ndarray,
        n_features: int,
        leaf_size: int,
        max_copies: int | None,
    ):
        self.ids = ids
        self.coords = coords
        self.n_features = n_features
        self.stand_in = np.arange(len(ids))
        self.root = BoxNode(np.arange(len(ids)), coords)
        self.leaves: list[BoxNode] = []
        stack = [(self.root, coords)]
        while stack:
            node, node_coords = stack.pop()
            if len(node.rows) > leaf_size:
                node.split = find_widest_split(
                    node_coords, (node.high - node.low)[:, 0], n_features
                )
                if node.split is None and max_copies:
                    self.stand_in[node.rows[max_copies:]] = node.rows[0]
                    node.rows = node.rows[:max_copies]
            if node.split is None:
                self.leaves.append(node)
                continue
            axis, threshold = node.split
            for mask in (node_coords[axis] < threshold, node_coords[axis] >= threshold):
                child_coords = node_coords.compress(mask, axis=1)
                node.halves.append(BoxNode(node.rows[mask], child_coords))
                stack.append((node.halves[-1], child_coords))
        self.weights = np.bincount(self.stand_in, weights, len(ids))

    def nearby_leaves(
        self, queries: np.ndarray, min_size: int
    ) -> Iterator[tuple[BoxNode, np.ndarray]]:
        """Route each query to its own leaf, or to a nearby one if its own has fewer than ``min_size`` points."""
        stack = [(self.root, np.arange(queries.shape[1]))]
        while stack:
            node, rows = stack.pop()
            if not node.halves:
                yield from _iter_leaf_chunks(node, rows)
            elif min(len(child.rows) for child in node.halves) < min_size:
                stack.append(
                    (max(node.halves, key=lambda child: len(child.rows)), rows)
                )
            elif len(rows):
                axis, threshold = node.split
                is_upper = queries[axis, rows] >= threshold
                stack += zip(node.halves, (rows[~is_upper], rows[is_upper]))

    def leaves_in_reach(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        query_filter: Callable[[BoxNode, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[BoxNode, np.ndarray]]:
        """Yield each leaf with the queries that have its bounding box within their squared search radius, ``reach``.

        The caller may lower ``reach`` between iterations, and ``query_filter`` may prune queries at any node.
        """
        stack = [(self.root, np.arange(queries.shape[1]))]
        while stack:
            node, rows = stack.pop()
            points = queries.take(rows, axis=1)
            min_sq_dists = self._squares(
                np.maximum(node.low - points, points - node.high)
            ).sum(axis=0)
            rows = rows[min_sq_dists * (1 - FLOAT_TOLERANCE) <= reach[rows]]
            if query_filter is not None and len(rows):
                rows = query_filter(node, rows)
            if not node.halves:
                yield from _iter_leaf_chunks(node, rows)
            elif len(rows):
                stack += [(child, rows) for child in node.halves]

    def encloses(
        self, points: np.ndarray, reach: np.ndarray, node: BoxNode
    ) -> np.ndarray:
        """Check whether the node's whole box is within each point's squared radius, with a margin for rounding."""
        max_sq_dists = self._squares(
            np.maximum(node.high - points, points - node.low)
        ).sum(axis=0)
        return max_sq_dists * (1 + FLOAT_TOLERANCE) <= reach

    def estimate(
        self, points: np.ndarray, leaf: BoxNode
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate squared distances to a leaf's points with one matrix product, with an error bound per query point.

        An estimate is never below the exact value, and exceeds it by at most the error bound.
        """
        n = self.n_features
        ref_coords = self.coords.take(leaf.rows, axis=1)
        center = leaf.low[:n] / 2 + leaf.high[:n] / 2
        left = points[:n] - center
        right = ref_coords[:n] - center
        is_missing = np.isnan(left)
        if is_missing.any():
            left[is_missing] = 0
            valid_mask = ~is_missing
            right_squares = right * right
        else:
            valid_mask = np.ones((1, left.shape[1]))
            right_squares = (right * right).sum(axis=0, keepdims=True)
        left_norms = (left * left).sum(axis=0)
        scale = 4 * (
            left_norms
            + right_squares.sum(axis=0).max()
            + LABEL_MISMATCH_COST * (len(points) - n)
        )
        if not np.isfinite(scale).all():
            return self.exact_matrix(points, ref_coords), np.zeros(len(scale))
        error = scale * ((len(points) + 4) * 2.0**-51) + 1e-300
        estimates = np.concatenate(
            [left, valid_mask, [left_norms + error / 2]]
        ).T @ np.concatenate([-2 * right, right_squares, np.ones((1, right.shape[1]))])
        if len(points) > n:
            estimates += LABEL_MISMATCH_COST * (
                points[n:, :, None] != ref_coords[n:, None, :]
            ).sum(axis=0, dtype=np.uint16)
        return estimates, error

    def exact(
        self, queries: np.ndarray, query_rows: np.ndarray, ref_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact squared distance of each (query, reference) pair, summed in axis order."""
        sq_dists = np.zeros(len(query_rows))
        for axis in range(len(queries)):
            diff = queries[axis].take(query_rows) - self.coords[axis].take(ref_rows)
            sq_dists += (
                np.fmax(diff * diff, 0)
                if axis < self.n_features
                else LABEL_MISMATCH_COST * (diff != 0)
            )
        return sq_dists

    def exact_matrix(self, points: np.ndarray, ref_coords: np.ndarray) -> np.ndarray:
        """Compute the same distances as ``exact`` for all pairs of query and reference points. For small inputs."""
        sq_dists = np.zeros((points.shape[1], ref_coords.shape[1]))
        for sq_diffs in self._squares(
            np.abs(points[:, :, None] - ref_coords[:, None, :])
        ):
            sq_dists += sq_diffs
        return sq_dists

    def _squares(self, diffs: np.ndarray) -> np.ndarray:
        """Convert per-axis differences to squared distance terms in place. Negative and NaN differences become 0."""
        np.fmax(diffs, 0, out=diffs)
        diffs *= diffs
        np.minimum(
            diffs[self.n_features :], LABEL_MISMATCH_COST, out=diffs[self.n_features :]
        )
        return diffs


def _iter_leaf_chunks(
    leaf: BoxNode, rows: np.ndarray
) -> Iterator[tuple[BoxNode, np.ndarray]]:
    chunk_size = max(1, MAX_MATRIX_ENTRIES // len(leaf.rows))
    for start in range(0, len(rows), chunk_size):
        yield leaf, rows[start : start + chunk_size]
