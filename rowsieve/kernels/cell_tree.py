"""Spatial partitioner for the neighbour joins: a tree of splits that assigns every point a cell id.

The tree is built from a sample, so cells hold similar numbers of distinct points even when the data is skewed.
Splits between groups come first, which packs small groups into a shared cell and gives each large group its own
subtree. The sample affects only load balancing, never the results.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from rowsieve.kernels.batches import PointBatch
from rowsieve.kernels.block import (
    LABEL_MISMATCH_COST,
    FLOAT_TOLERANCE,
    median_split_threshold,
    find_widest_split,
)

GROUP_AXIS = -1
NO_AXIS = -2
RING_CELLS = 2048
# Maximum number of tree paths traversed at once. A point has one path per subtree within its search radius.
MAX_PATHS = 1 << 15

# A tree is serialized as its nodes in preorder. Each node is (axis, threshold, group whose points it splits).
Split = tuple[int, float, float]
LEAF: Split = (NO_AXIS, 0.0, 0.0)


def build_tree(sample: PointBatch, points_per_cell: int) -> list[Split]:
    """Split a sample until every cell has at most ``points_per_cell`` points or contains only duplicates."""
    splits = []
    stack = [np.arange(sample.size)]
    while stack:
        rows = stack.pop()
        split = _choose_split(sample, rows) if len(rows) > points_per_cell else LEAF
        splits.append(split)
        axis, threshold, _ = split
        if axis != NO_AXIS:
            values = (
                sample.groups[rows]
                if axis == GROUP_AXIS
                else sample.coordinate(rows, axis)
            )
            stack += [rows[values >= threshold], rows[values < threshold]]
    return splits


def _choose_split(sample: PointBatch, rows: np.ndarray) -> Split:
    groups = sample.groups[rows]
    if groups.min() < groups.max():
        return GROUP_AXIS, median_split_threshold(groups), 0.0
    n_features = sample.n_features[rows[0]]
    coords = sample.coordinate(
        rows, np.arange(n_features + sample.n_labels[rows[0]])[:, None]
    )
    split = find_widest_split(coords, np.ptp(coords, axis=1), n_features)
    return LEAF if split is None else (*split, float(groups[0]))


def attach_subtrees(
    base_tree: Iterable[Split], subtrees: dict[int, list[Split]]
) -> list[Split]:
    """Replace leaves of ``base_tree`` with ``subtrees``, which are keyed by cell id."""
    splits, cell_id = [], 0
    for split in base_tree:
        if split[0] == NO_AXIS:
            splits += subtrees.get(cell_id, [LEAF])
            cell_id += 1
        else:
            splits.append(split)
    return splits


class CellTree(NamedTuple):
    """A partition tree stored as arrays indexed by node. A node's lower child immediately follows it.

    Relative to a point, cells are grouped into *rings*: ring 0 is its own cell, ring 1 the rest of an enclosing
    subtree of up to ``RING_CELLS`` cells, ring 2 the rest of a subtree that many times larger, and so on.
    """

    axis: np.ndarray
    threshold: np.ndarray
    group: np.ndarray
    upper_child: np.ndarray
    extent: np.ndarray
    ring: np.ndarray
    cell: np.ndarray

    @classmethod
    def of(cls, cuts: list[Split]) -> "CellTree":
        """Build a tree from splits in preorder, recording each node's children and its bounds on the split axis."""
        axis, threshold, group = map(np.array, zip(*cuts))
        upper_child = np.zeros(len(cuts), dtype=np.int32)
        extent = np.zeros((len(cuts), 2))
        stack: list[tuple[int | None, dict]] = [(None, {})]
        for node, (split_axis, split_value, _) in enumerate(cuts):
            parent, bounds = stack.pop()
            if parent is not None:
                upper_child[parent] = node
            if split_axis != NO_AXIS:
                low, high = extent[node] = bounds.get(split_axis, (-np.inf, np.inf))
                stack += [
                    (node, bounds | {split_axis: (split_value, high)}),
                    (None, bounds | {split_axis: (low, split_value)}),
                ]
        n_cells = _aggregate_bottom_up(
            axis, upper_child, np.ones((axis == NO_AXIS).sum()), np.add
        )
        ring = np.where(
            axis >= 0, np.ceil(np.log2(n_cells) / np.log2(RING_CELLS)), 0
        ).astype(np.int8)
        cell = np.where(axis == NO_AXIS, np.cumsum(axis == NO_AXIS) - 1, -1).astype(
            np.int32
        )
        return cls(
            axis.astype(np.int32), threshold, group, upper_child, extent, ring, cell
        )

    @property
    def n_cells(self) -> int:
        return int(self.cell[-1]) + 1

    def holds_whole_groups(self) -> np.ndarray:
        """Return a mask of the cells reached only by group splits, whose points have no neighbours in other cells."""
        has_whole_groups = np.ones(len(self.axis), dtype=bool)
        for node in np.flatnonzero(self.axis != NO_AXIS):
            has_whole_groups[[node + 1, self.upper_child[node]]] = (
                has_whole_groups[node] and self.axis[node] == GROUP_AXIS
            )
        return has_whole_groups[self.axis == NO_AXIS]

    def locate(self, points: PointBatch) -> np.ndarray:
        """Return the cell id of each point."""
        nodes = np.zeros(points.size, dtype=np.int32)
        rows = np.arange(points.size)
        while len(rows := rows[self.axis[nodes[rows]] != NO_AXIS]):
            current = nodes[rows]
            values, _ = self._values(points, rows, current)
            nodes[rows] = np.where(
                values >= self.threshold[current],
                self.upper_child[current],
                current + 1,
            )
        return self.cell[nodes]

    def fold(self, cell_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate ``cell_values`` over each node's subtree using ``combine``."""
        return _aggregate_bottom_up(self.axis, self.upper_child, cell_values, combine)

    def in_reach(
        self,
        points: PointBatch,
        reach: np.ndarray,
        only_ring: int | None = None,
        is_of_interest: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of cells within each point's squared radius ``reach``, and their ids ordered by point.

        The predicate ``is_of_interest(rows, nodes)`` can prune whole subtrees for a point. When there are too many
        active paths, half of the points are deferred, so working memory does not depend on the number of cells.
        """

        def descend(
            rows: np.ndarray, nodes: np.ndarray, rings: np.ndarray, sq_dists: np.ndarray
        ) -> tuple[list, list]:
            """Advance the paths one level. Return the new paths, and the rows and cells of those already at a leaf."""
            is_active = True if is_of_interest is None else is_of_interest(rows, nodes)
            at_leaf = is_active & (self.axis[nodes] == NO_AXIS)
            at_split = is_active & (self.axis[nodes] != NO_AXIS)
            if only_ring is not None:
                at_leaf &= rings == only_ring
            new_matches = [rows[at_leaf], self.cell[nodes[at_leaf]]]
            rows = rows[at_split]
            nodes = nodes[at_split]
            rings = rings[at_split]
            sq_dists = sq_dists[at_split]

            values, can_cross = self._values(points, rows, nodes)
            far_sq_dists = sq_dists + self._cost_of_crossing(
                points, rows, nodes, values
            )
            visit_far = can_cross & (
                far_sq_dists * (1 - FLOAT_TOLERANCE) <= reach[rows]
            )
            if only_ring is not None:
                visit_far &= self.ring[nodes] <= only_ring
            is_upper = values >= self.threshold[nodes]
            lower = nodes + 1
            upper = self.upper_child[nodes]
            near = (rows, np.where(is_upper, upper, lower), rings, sq_dists)
            far = (
                rows,
                np.where(is_upper, lower, upper),
                np.maximum(rings, self.ring[nodes]),
                far_sq_dists,
            )
            return [
                np.concatenate([near_col, far_col[visit_far]])
                for near_col, far_col in zip(near, far)
            ], new_matches

        rows = np.arange(points.size)
        stack = [
            (
                [rows, np.zeros_like(rows), np.zeros_like(rows), np.zeros(points.size)],
                [rows[:0], self.cell[:0]],
            )
        ]
        cell_counts, cells = np.zeros_like(rows), []
        while stack:
            paths, matches = stack.pop()
            if not len(rows := paths[0]):
                cell_counts += np.bincount(matches[0], minlength=points.size)
                cells.append(matches[1][np.argsort(matches[0], kind="stable")])
            elif len(rows) > MAX_PATHS and rows.min() < rows.max():
                pivot = (rows.min() + rows.max()) // 2
                for compare in (np.greater, np.less_equal):
                    stack.append(
                        [
                            [col[compare(cols[0], pivot)] for col in cols]
                            for cols in (paths, matches)
                        ]
                    )
            else:
                paths, new_matches = descend(*paths)
                stack.append((paths, [*map(np.concatenate, zip(matches, new_matches))]))
        return cell_counts, np.concatenate(cells)

    def _values(
        self, points: PointBatch, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the value to compare with each node's threshold, and whether neighbours can lie across the split.

        A group missing from the sample may fall into another group's subtree, where its points all go to one cell.
        """
        axis = self.axis[nodes]
        groups = points.groups[rows]
        can_cross = (axis != GROUP_AXIS) & (groups == self.group[nodes])
        fallback = np.where(axis == GROUP_AXIS, groups, -np.inf)
        return (
            np.where(can_cross, points.coordinate(rows, np.maximum(axis, 0)), fallback),
            can_cross,
        )

    def _cost_of_crossing(
        self,
        points: PointBatch,
        rows: np.ndarray,
        nodes: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Return the increase in squared distance from a node's region to the far side of its split."""
        max_cost = np.where(
            self.axis[nodes] < points.n_features[rows], np.inf, LABEL_MISMATCH_COST
        )
        with np.errstate(over="ignore", invalid="ignore"):
            old_diff = values - np.clip(
                values, self.extent[nodes, 0], self.extent[nodes, 1]
            )
            new_diff = values - self.threshold[nodes]
            return np.fmax(
                np.minimum(new_diff * new_diff, max_cost)
                - np.minimum(old_diff * old_diff, max_cost),
                0,
            )


def _aggregate_bottom_up(
    axis: np.ndarray,
    upper_child: np.ndarray,
    cell_values: np.ndarray,
    combine: np.ufunc,
) -> np.ndarray:
    node_values = np.empty((len(axis), *cell_values.shape[1:]), dtype=cell_values.dtype)
    node_values[axis == NO_AXIS] = cell_values
    for node in np.flatnonzero(axis != NO_AXIS)[::-1]:
        node_values[node] = combine(
            node_values[node + 1], node_values[upper_child[node]]
        )
    return node_values
