"""k-nearest-neighbour search over the reference points (``known``) in one block of a neighbour join."""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa

from rowsieve.kernels.batches import concat_chunks, build_list_array
from rowsieve.kernels.block import Block, BoxNode
from rowsieve.kernels.groups import iter_group_blocks

# Reference points to exclude from a query's neighbours: none, the one with the same id, or all exact duplicates.
Exclusion = Literal["nothing", "self", "copies"]

# Approximate number of neighbours searched for at once, and the number of candidates buffered before pruning.
NEIGHBORS_PER_STEP = 1 << 17
MAX_CANDIDATES = 1 << 21
# Up to this many pairs, as in a small group, brute force is faster than generating candidates.
MAX_DIRECT_PAIRS = 4096


def neighbor_lists(
    queries: pa.Table,
    known: pa.Table,
    *,
    k: int,
    exclude: Exclusion,
    carry: list[str],
    limit: float = np.inf,
    with_ids: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``carry`` columns with its ``neighbor_ids`` and ``sq_dists``, nearest first.

    Only neighbours within the query's squared radius ``reach`` are returned, or ``limit`` if that column is absent.
    """

    def iter_results() -> Iterator[tuple[np.ndarray, ...]]:
        for rows, search in _searches(queries, known, k, exclude, limit):
            if search is None:
                yield rows, np.zeros_like(rows), rows[:0], np.empty(0)
            else:
                query_idx, ref_rows, sq_dists = search.run()
                yield rows, np.bincount(
                    query_idx, minlength=len(rows)
                ), search.block.ids[ref_rows], sq_dists

    for rows, counts, ids, sq_dists in concat_chunks(iter_results()):
        result = queries.select(carry).take(rows)
        if with_ids:
            result = result.append_column("neighbor_ids", build_list_array(counts, ids))
        yield from result.append_column(
            "sq_dists", build_list_array(counts, sq_dists)
        ).to_batches()


def upper_bounds(
    queries: pa.Table, known: pa.Table, *, k: int, exclude: Exclusion, carry: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``carry`` columns with ``reach``, a cheap upper bound on its squared k-distance."""
    reach = np.full(queries.num_rows, np.inf)
    for rows, search in _searches(queries, known, k, exclude, np.inf):
        if search is not None:
            reach[rows] = search.first_bounds()
    yield from queries.select(carry).append_column(
        "reach", pa.array(reach)
    ).to_batches()


def _searches(
    queries: pa.Table, known: pa.Table, k: int, exclude: Exclusion, limit: float
) -> Iterator[tuple[np.ndarray, "_Search | None"]]:
    """Yield each chunk of query rows with its search, or with None if the group has no reference points."""
    ids = queries["id"].to_numpy()
    reach = (
        queries["reach"].to_numpy()
        if "reach" in queries.column_names
        else np.full(len(ids), float(limit))
    )
    chunk_size = max(512, NEIGHBORS_PER_STEP // max(k, 16))
    for rows, coords, block in iter_group_blocks(
        queries, known, chunk_size, min_leaf_size=3 * k, max_copies=k + 1
    ):
        yield rows, (
            None
            if block is None
            else _Search(block, coords, ids[rows], reach[rows], k, exclude)
        )


class _Search:
    """A k-NN search that selects candidates by fast distance estimates, then ranks them by exact distance and id.

    ``best`` holds each query's k lowest estimates so far, and ``bound`` the highest of those.
    """

    def __init__(
        self,
        block: Block,
        queries: np.ndarray,
        ids: np.ndarray,
        reach: np.ndarray,
        k: int,
        exclude: Exclusion,
    ):
        self.block = block
        self.queries = queries
        self.ids = ids
        self.reach = reach
        self.k, self.exclude = k, exclude
        self.best = np.repeat(reach[:, None], k, axis=1)
        self.bound = reach.copy()
        self.shortlist: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_listed = 0

    def first_bounds(self) -> np.ndarray:
        """Compute upper bounds on the squared k-distances from a single leaf per query."""
        for leaf, rows in self.block.nearby_leaves(self.queries, self.k + 1):
            self._tighten(leaf, rows)
        return self.bound

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each neighbour pair's query row, reference row and squared distance, by query, distance and id."""
        if len(self.ids) * len(self.block.ids) <= MAX_DIRECT_PAIRS:
            return self._measure_all()
        first_leaf = np.empty(len(self.ids), dtype=np.int64)
        for leaf, rows in self.block.nearby_leaves(self.queries, self.k + 1):
            first_leaf[rows] = leaf.rows[0]
            self._scan(leaf, rows)
        for leaf, rows in self.block.leaves_in_reach(self.queries, self.bound):
            if len(rows := rows[first_leaf[rows] != leaf.rows[0]]):
                self._scan(leaf, rows)
        return self._weed()

    def _measure_all(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sq_dists = self.block.exact_matrix(self.queries, self.block.coords)
        self._bar(
            sq_dists,
            sq_dists == 0,
            np.arange(len(self.ids)),
            np.arange(len(self.block.ids)),
        )
        order = np.argsort(sq_dists, axis=1, kind="stable")[:, : self.k]
        sq_dists = np.take_along_axis(sq_dists, order, axis=1)
        in_range = sq_dists <= self.reach[:, None]
        return np.nonzero(in_range)[0], order[in_range], sq_dists[in_range]

    def _bar(
        self,
        sq_dists: np.ndarray,
        may_be_zero: np.ndarray,
        rows: np.ndarray,
        ref_rows: np.ndarray,
    ) -> None:
        """Mask excluded pairs in a distance matrix with NaN, which sorts last and fails every threshold check."""
        if self.exclude == "nothing":
            return
        i, j = np.divmod(np.flatnonzero(may_be_zero), len(ref_rows))
        if self.exclude == "self":
            is_excluded = self.ids[rows[i]] == self.block.ids[ref_rows[j]]
        else:
            is_excluded = (
                self.queries[:, rows[i]] == self.block.coords[:, ref_rows[j]]
            ).all(axis=0)
        sq_dists[i[is_excluded], j[is_excluded]] = np.nan

    def _tighten(
        self, leaf: BoxNode, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tighten the bounds using a leaf. Return the queries with candidates in it, their estimates and errors."""
        estimates, error = self.block.estimate(self.queries.take(rows, axis=1), leaf)
        min_sq_dists = estimates.min(axis=1) - error
        if not (has_candidates := min_sq_dists <= self.bound[rows]).all():
            rows = rows[has_candidates]
            estimates = estimates[has_candidates]
            error = error[has_candidates]
        if (min_sq_dists <= 0).any():
            self._bar(estimates, estimates <= error[:, None], rows, leaf.rows)
        merged = np.concatenate([self.best[rows], estimates], axis=1)
        merged.partition(self.k - 1, axis=1)
        self.best[rows], self.bound[rows] = merged[:, : self.k], merged[:, self.k - 1]
        return rows, estimates, error

    def _scan(self, leaf: BoxNode, rows: np.ndarray) -> None:
        """Add the points of a leaf that may be among the k nearest to the candidate buffer."""
        rows, estimates, error = self._tighten(leaf, rows)
        flat_idx = np.flatnonzero(estimates <= (self.bound[rows] + error)[:, None])
        i = flat_idx // len(leaf.rows)
        self.shortlist.append(
            (
                rows[i],
                leaf.rows[flat_idx - i * len(leaf.rows)],
                estimates.take(flat_idx) - error[i],
            )
        )
        self.n_listed += len(flat_idx)
        # Tied candidates all pass the bound, so prune the buffer once it grows to a few times the result size.
        if self.n_listed > min(MAX_CANDIDATES, NEIGHBORS_PER_STEP + 3 * self.best.size):
            self.shortlist, self.n_listed = [self._weed()], 0

    def _take_shortlist(self) -> tuple[np.ndarray, np.ndarray]:
        """Drain the candidate buffer and return the query and reference rows of pairs still within the bounds."""
        query_rows, ref_rows, lower_bounds = map(np.concatenate, zip(*self.shortlist))
        self.shortlist = []
        valid_idx = np.flatnonzero(lower_bounds <= self.bound[query_rows])
        return query_rows[valid_idx], ref_rows[valid_idx]

    def _weed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune the candidates to the top k per query and return them sorted by query, exact distance and id."""
        query_rows, ref_rows = self._take_shortlist()
        sq_dists = self.block.exact(self.queries, query_rows, ref_rows)
        # A single composite integer key sorts several times faster than three separate keys.
        unique_dists, distance_rank = np.unique(sq_dists, return_inverse=True)
        order = np.argsort(
            (query_rows * len(unique_dists) + distance_rank) * len(self.block.ids)
            + ref_rows
        )
        counts = np.bincount(query_rows, minlength=len(self.ids))
        order = order[
            np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
            < self.k
        ]
        order = order[sq_dists[order] <= self.reach[query_rows[order]]]
        return query_rows[order], ref_rows[order], sq_dists[order]
