"""Partition a neighbour join into blocks of bounded size and run a task on each block."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowsieve.plans import limits


@dataclass(frozen=True)
class BlockTask:
    """A computation over one block of queries and reference points.

    ``run(queries, reference)`` yields the queries' ``carry`` columns followed by the columns declared in ``adds``.
    ``max_copies``, if set, is the most duplicates of a reference point the task needs: those with the lowest ids, or a
    single row with their total ``weight``. ``fetch`` lists the reference columns it reads in addition to the point.
    """

    run: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]
    carry: Sequence[str]
    adds: StructType
    max_copies: int | None = None
    fetch: Sequence[str] = ()

    def __call__(
        self, queries: pa.Table, reference: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        # Squaring very large coordinates overflows to an infinite distance, which the kernels handle.
        with np.errstate(over="ignore", invalid="ignore"):
            yield from self.run(queries, reference)

    def schema(self, queries: DataFrame) -> StructType:
        passthrough_fields = (
            StructField(name, queries.schema[name].dataType) for name in self.carry
        )
        return StructType([*passthrough_fields, *self.adds]).toNullable()


@dataclass(frozen=True)
class Placed:
    """Rows that are assigned to cells by a ``cell`` column and are cheap to rescan."""

    rows: DataFrame
    n_rows: int
    n_cells: int
    counted: np.ndarray | None = None

    @cached_property
    def sizes(self) -> np.ndarray:
        """The row count of each cell. Requires a scan unless precomputed in ``counted``."""
        if self.counted is not None:
            return self.counted
        counts = self.rows.groupBy("cell").count().toArrow()
        sizes = np.zeros(self.n_cells, dtype=np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return sizes

    def cells_over(self, limit: int) -> list[int]:
        """Return the cells with more than ``limit`` rows."""
        return (
            np.flatnonzero(self.sizes > limit).tolist() if self.n_rows > limit else []
        )

    def with_rows(self, rows: DataFrame) -> "Placed":
        """Return a copy backed by ``rows``, which must be the same rows but may have different columns."""
        return Placed(rows, self.n_rows, self.n_cells, self.sizes)

    def only(self, cell_mask: np.ndarray) -> "Placed":
        """Filter to the rows of the cells selected by a boolean mask."""
        cells = self.rows.sparkSession.createDataFrame(
            pa.table({"cell": np.flatnonzero(cell_mask).astype(np.int32)})
        )
        sizes = self.sizes * cell_mask
        return Placed(
            self.rows.join(F.broadcast(cells), "cell", "left_semi"),
            int(sizes.sum()),
            self.n_cells,
            sizes,
        )


def join_by_cell(
    queries: Placed,
    reference: Placed,
    reference_columns: list[str],
    task: BlockTask,
    limit: int,
) -> DataFrame:
    """Run ``task`` on each cell's queries and reference points, in blocks of up to about ``limit`` rows per side."""
    query_columns = [name for name in queries.rows.columns if name != "cell"]
    schema = task.schema(queries.rows)
    arrow_schema = to_arrow_schema(schema)

    def run_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_pairs = (
            (
                _select_flagged_rows(batch, query_columns, "_is_query"),
                _select_flagged_rows(batch, reference_columns, "_is_known"),
            )
            for batch in batches
        )
        query_table, reference_table = map(pa.Table.from_batches, zip(*batch_pairs))
        if query_table.num_rows:
            for result_batch in task(query_table, reference_table):
                yield result_batch.cast(arrow_schema)

    if queries is reference and not reference.cells_over(limit):
        n_blocks = reference.n_cells
        rows = reference.rows.selectExpr(
            "*", "cell AS _block", "true AS _is_query", "true AS _is_known"
        )
    else:
        query_rows, reference_rows, n_blocks = _assign_blocks(queries, reference, limit)
        query_rows = query_rows.selectExpr(
            *query_columns, "_block", "true AS _is_query", "false AS _is_known"
        )
        reference_rows = reference_rows.selectExpr(
            *reference_columns, "_block", "false AS _is_query", "true AS _is_known"
        )
        rows = query_rows.unionByName(reference_rows, allowMissingColumns=True)
    # Assign blocks round-robin: hash partitioning would give some partitions several blocks and leave others empty.
    n_partitions = min(max(n_blocks, 1), limits.max_partitions(rows.sparkSession))
    return (
        rows.repartitionById(n_partitions, "_block")
        .groupBy("_block")
        .applyInArrow(run_block, schema)
    )


def _select_flagged_rows(
    batch: pa.RecordBatch, columns: list[str], flag_column: str
) -> pa.RecordBatch:
    """Select ``columns`` from the flagged rows of a batch, avoiding a copy if every row is flagged."""
    projected = batch.select(columns)
    return (
        projected.filter(batch[flag_column])
        if batch[flag_column].false_count
        else projected
    )


def _assign_blocks(
    queries: Placed, reference: Placed, limit: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return both sides with a ``_block`` id column, along with the number of blocks.

    A block pairs one shard of a cell's queries with one shard of its reference points, so each row is replicated once
    per shard of the other side. Cells without queries are pruned before the shuffle.
    """
    if max(queries.n_rows, reference.n_rows) <= limit:
        query_rows, reference_rows = (
            side.rows.withColumnRenamed("cell", "_block")
            for side in (queries, reference)
        )
        return query_rows, reference_rows, reference.n_cells
    cells = np.flatnonzero(queries.sizes).astype(np.int32)
    query_shards = np.ceil(queries.sizes[cells] / limit).astype(int)
    reference_shards = np.maximum(np.ceil(reference.sizes[cells] / limit), 1).astype(
        int
    )
    blocks_per_cell = query_shards * reference_shards
    block_offsets = np.cumsum(blocks_per_cell) - blocks_per_cell
    columns = {
        "cell": cells,
        "_first": block_offsets,
        "_query_shards": query_shards,
        "_known_shards": reference_shards,
    }
    # Safe to broadcast: the layout has at most one row per cell, and the partitioner bounds the number of cells.
    layout = F.broadcast(reference.rows.sparkSession.createDataFrame(pa.table(columns)))

    def with_block_id(side: Placed, side_name: str, other_name: str) -> DataFrame:
        sharded = side.rows.join(layout, "cell").selectExpr(
            "*",
            f"pmod(xxhash64(id), _{side_name}_shards) AS _{side_name}_shard",
            f"explode(sequence(0, _{other_name}_shards - 1)) AS _{other_name}_shard",
        )
        return sharded.selectExpr(
            "*", "int(_first + _query_shard * _known_shards + _known_shard) AS _block"
        )

    return (
        with_block_id(queries, "query", "known"),
        with_block_id(reference, "known", "query"),
        int(blocks_per_cell.sum()),
    )
