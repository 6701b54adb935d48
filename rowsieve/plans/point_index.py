"""Spatial join that matches each query with its candidate neighbours among the indexed points.

A *points* DataFrame has a unique ``id bigint`` and finite ``features array<double>``. It may also have
``labels array<string>``, which are treated as one-hot encoded, and a non-null ``group_key``, in which case
points are only compared within their group.

Both sides are shuffled by spatial cell. Each task receives a bounded number of rows from either side: in an oversized
cell, excess duplicate points are dropped first and the rest is split into shards. As in Spark's own joins, if the
indexed points are below the session's broadcast threshold, they are broadcast and the queries are not shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.errors import TooFewRowsError
from rowsieve.functions.sampling import is_sampled
from rowsieve.kernels.batches import batches_to_tables
from rowsieve.plans import limits
from rowsieve.plans.blocks import BlockTask, Placed, join_by_cell
from rowsieve.plans.partitioning import Partitioner, RandomTrees, get_spatial_columns
from rowsieve.plans.shaping import aggregate, top_n_per_group, create_small_df
from rowsieve.plans.storage import Stored, materialize_with_stats

MAX_BLOCK_BYTES = 128 << 20
MIN_CELL_ROWS = 2048
# Above this mean number of cells per query, it is cheaper to first resolve as many queries as possible in their own cell.
# With only a few cells, estimating the fan-out costs more than it saves.
MAX_FAN_OUT = 4
FEW_CELLS = 10
FAN_OUT_SAMPLE_ROWS = 2000


class PointIndex:
    """A spatial index of points, built once and reused across searches."""

    def __init__(self, points: DataFrame | Stored, trees: RandomTrees | None = None):
        """With ``trees``, each point has one home cell per tree, and ``join_home`` is the only supported search."""
        stored = (
            points if isinstance(points, Stored) else materialize_with_stats(points)
        )
        self.points = stored.rows
        self.n_rows = stored.n_rows
        self.spark = self.points.sparkSession
        self.is_broadcast = stored.fits_broadcast
        self._block_rows = min(
            limits.max_task_rows(self.spark),
            max(MAX_BLOCK_BYTES // stored.row_bytes, 1024),
        )
        self._trees = trees
        self._thinned: dict[int, Placed] = {}

    @classmethod
    def of(cls, points: "DataFrame | PointIndex") -> "PointIndex":
        """Build an index from a DataFrame of points, or return an existing index unchanged."""
        return points if isinstance(points, cls) else cls(points)

    def require_rows(self, min_rows: int) -> None:
        """Raise ``TooFewRowsError`` if the index has fewer than ``min_rows`` points."""
        if self.n_rows < min_rows:
            raise TooFewRowsError(
                f"at least {min_rows} usable rows are needed, but there are only {self.n_rows}"
            )

    @cached_property
    def partitioner(self) -> Partitioner:
        """A partitioner with cells small enough to use every core and stay well below the block size despite sampling error."""
        rows_per_core = int(
            1.25 * self.n_rows / self.spark.sparkContext.defaultParallelism
        )
        return Partitioner.fit(
            self.points,
            self.n_rows,
            min(max(rows_per_core, MIN_CELL_ROWS), self._block_rows // 4),
        )

    def join_near(self, queries: DataFrame, reach: str, task: BlockTask) -> DataFrame:
        """Run ``task``, pairing each query exactly once with every indexed point within squared distance ``reach``.

        A query appears in exactly one block if the index is broadcast, and in one or more otherwise.
        """
        if self.is_broadcast:
            return self._join_broadcast(queries, task)
        return self.join_cells(
            self.partitioner.with_cells_in_reach(queries, reach), task
        )[1]

    def join_home(self, queries: DataFrame, task: BlockTask) -> DataFrame:
        """Run ``task`` on each query against only the indexed points in its own cell."""
        return self._join(
            self._placed if queries is self.points else self._place(queries), task
        )

    @property
    def has_small_groups(self) -> bool:
        """Whether most points belong to groups contained in a single block, making ``join_small_groups`` worthwhile."""
        if self.is_broadcast or "group_key" not in self.points.columns:
            return False
        return 2 * self._small_groups.n_rows > self.n_rows

    def join_small_groups(
        self,
        task: BlockTask,
        to_queries: Callable[[DataFrame], DataFrame] = lambda points: points,
    ) -> DataFrame:
        """Run ``task`` on the groups contained in a single block. Each point is shuffled once, and its result is final."""
        small_groups = self._small_groups.with_rows(to_queries(self._small_groups.rows))
        return join_by_cell(
            small_groups,
            small_groups,
            self._known_columns(task),
            task,
            self._block_rows,
        )

    @cached_property
    def large_groups(self) -> "PointIndex | None":
        """An index of the groups not covered by ``join_small_groups``, or None if there are none."""
        if self._small_groups.n_rows == self.n_rows:
            return None
        return PointIndex(
            self._placed.only(self._small_groups.sizes == 0).rows.select(
                self.points.columns
            )
        )

    def join_cells(
        self,
        routed_queries: DataFrame,
        task: BlockTask,
        *,
        leave_out: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Run ``task`` on each query in each of its ``cells``, dropping the ``leave_out`` columns before the shuffle.

        Returns the materialized queries and the task's output.
        """
        stored = materialize_with_stats(
            routed_queries, n_visits="coalesce(sum(size(cells)), 0)"
        )
        exploded = stored.rows.selectExpr("*", "explode(cells) AS cell").drop(
            "cells", *leave_out
        )
        return stored.rows, self._join(
            Placed(exploded, stored.metrics["n_visits"], self.partitioner.n_cells), task
        )

    def count_enclosed(self, queries: DataFrame, reach: str) -> DataFrame:
        """Add ``n_enclosed``, the indexed point count of cells fully within ``reach``, and the ``cells`` left to search."""
        if (
            get_spatial_columns(self.points) != ["features"]
            or self.partitioner.n_cells <= FEW_CELLS
        ):
            return self.partitioner.with_cells_in_reach(queries, reach).withColumn(
                "n_enclosed", F.lit(0)
            )
        return self.partitioner.with_enclosed_counts(queries, reach, self._placed.rows)

    def has_shards(self, task: BlockTask) -> bool:
        """Return whether any cell is sharded, in which case a query can span several blocks within one cell."""
        return bool(self._known(task).cells_over(self._block_rows))

    def excess_fan_out(self, queries: DataFrame, reach: str) -> float | None:
        """Return the estimated mean number of cells within ``reach`` of a query if it exceeds ``MAX_FAN_OUT``, else None."""
        if self.is_broadcast or self.partitioner.n_cells <= FEW_CELLS:
            return None
        sample = queries.where(
            is_sampled(["id"], min(FAN_OUT_SAMPLE_ROWS / self.n_rows, 1), seed=1)
        )
        fan_out = (
            self.partitioner.with_cells_in_reach(sample, reach)
            .selectExpr("avg(size(cells))")
            .first()[0]
        )
        return fan_out if fan_out and fan_out > MAX_FAN_OUT else None

    @cached_property
    def _broadcast_points(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.points.toArrow().combine_chunks())

    def _join_broadcast(self, queries: DataFrame, task: BlockTask) -> DataFrame:
        points_broadcast = self._broadcast_points
        columns = self._known_columns(task)
        block_rows = self._block_rows

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in batches_to_tables(batches, block_rows):
                yield from task(block, points_broadcast.value.select(columns))

        return queries.mapInArrow(probe, task.schema(queries))

    def _join(self, queries: Placed, task: BlockTask) -> DataFrame:
        indexed_points = self._known(task)
        columns = self._known_columns(task) + (
            [] if indexed_points is self._placed else ["weight"]
        )
        return join_by_cell(queries, indexed_points, columns, task, self._block_rows)

    def _known_columns(self, task: BlockTask) -> list[str]:
        return list(
            dict.fromkeys(["id", *get_spatial_columns(self.points), *task.fetch])
        )

    def _place(self, points: DataFrame) -> Placed:
        stored = materialize_with_stats(self.partitioner.with_cell(points))
        return Placed(stored.rows, stored.n_rows, self.partitioner.n_cells)

    @cached_property
    def _placed(self) -> Placed:
        """The indexed points with their cells. Recomputing the cells is cheaper than materializing the points again."""
        if self._trees:
            return Placed(
                self._trees.with_cell(self.points),
                self.n_rows * self._trees.n_trees,
                self._trees.n_cells,
            )
        return Placed(
            self.partitioner.with_cell(self.points),
            self.n_rows,
            self.partitioner.n_cells,
        )

    @cached_property
    def _small_groups(self) -> Placed:
        return self._placed.only(
            self.partitioner.tree.holds_whole_groups()
            & (self._placed.sizes <= self._block_rows)
        )

    def _known(self, task: BlockTask) -> Placed:
        """Return the indexed side of the join, without the duplicates in oversized cells that ``task`` does not need."""
        if task.max_copies is None or not self._placed.cells_over(self._block_rows):
            return self._placed
        if task.max_copies not in self._thinned:
            self._thinned[task.max_copies] = self._thin(task.max_copies)
        return self._thinned[task.max_copies]

    def _thin(self, max_copies: int) -> Placed:
        """Keep at most ``max_copies`` of each point in oversized cells. Both branches reduce hot keys map-side."""
        oversized_cells = self._placed.cells_over(self._block_rows)
        dedup_keys = ["cell", *get_spatial_columns(self.points)]
        cells_df = F.broadcast(
            create_small_df(
                self.spark, [(cell,) for cell in oversized_cells], "cell int"
            )
        )
        rows = self._placed.rows.selectExpr(*dedup_keys, "id", "1L AS weight")
        oversized_df, remaining_df = (
            rows.join(cells_df, "cell", how) for how in ("left_semi", "left_anti")
        )
        if max_copies == 1:
            deduped = materialize_with_stats(
                aggregate(oversized_df, dedup_keys, id="min(id)", weight="count(*)")
            )
        else:
            deduped = materialize_with_stats(
                top_n_per_group(
                    oversized_df, dedup_keys, "id", max_copies, "copy"
                ).drop("copy")
            )
        n_rows = (
            self._placed.n_rows
            - int(self._placed.sizes[oversized_cells].sum())
            + deduped.n_rows
        )
        return Placed(
            remaining_df.unionByName(deduped.rows), n_rows, self._placed.n_cells
        )
