"""Radius joins and neighbour counts. ``radius`` is inclusive, and is a number or a SQL expression over the queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rowsieve.functions import sql
from rowsieve.kernels import radius as kernel
from rowsieve.plans.blocks import BlockTask
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import materialize

SQUARED_RADIUS = "radius * radius"


def with_radius(queries: DataFrame, radius: float | str) -> DataFrame:
    """Add or replace the ``radius`` column."""
    if not isinstance(radius, str) and not radius >= 0:
        raise ValueError(f"a radius cannot be {radius}")
    return queries.withColumn(
        "radius",
        F.expr(f"double({radius})" if isinstance(radius, str) else sql.double(radius)),
    )


def radius_join(
    queries: DataFrame,
    reference: DataFrame | PointIndex,
    radius: float | str,
    *,
    carry: Sequence[str] = ("id",),
    fetch: Sequence[str] = ("id",),
) -> DataFrame:
    """Return all pairs within ``radius``: the query's ``carry`` columns, ``neighbor_<fetch column>`` and ``dist``.

    The output grows quadratically with point density. Use ``count_within_radius`` if only counts are needed.
    """
    index = PointIndex.of(reference)
    neighbor_fields = [
        StructField(f"neighbor_{name}", index.points.schema[name].dataType)
        for name in fetch
    ]
    kernel_fn = partial(kernel.close_pairs, carry=list(carry), fetch=list(fetch))
    task = BlockTask(
        kernel_fn,
        carry,
        StructType(neighbor_fields).add("dist", DoubleType()),
        fetch=fetch,
    )
    return index.join_near(with_radius(queries, radius), SQUARED_RADIUS, task)


def count_within_radius(
    queries: DataFrame,
    reference: DataFrame | PointIndex,
    radius: float | str,
    *,
    enough: int | None = None,
) -> DataFrame:
    """Add ``n_near``, the number of reference points within the radius of each query, without materializing pairs.

    Cells entirely within the radius contribute their row counts without being scanned.
    If ``enough`` is set, counting may stop early at any value at or above it, making the cost independent of density.
    """
    index = PointIndex.of(reference)
    kernel_fn = partial(
        kernel.close_counts, enough=enough or float("inf"), carry=queries.columns
    )
    task = BlockTask(
        kernel_fn, queries.columns, StructType().add("n_near", LongType()), max_copies=1
    )
    radius_queries = with_radius(queries, radius)

    def sum_partial_counts(counts: DataFrame) -> DataFrame:
        return (
            counts
            if index.is_broadcast
            else aggregate(counts, queries.columns, n_near="sum(n_near)")
        )

    def count_across_cells(df: DataFrame) -> DataFrame:
        if index.is_broadcast or enough is not None:
            return sum_partial_counts(index.join_near(df, SQUARED_RADIUS, task))
        routed, scanned_counts = index.join_cells(
            index.count_enclosed(df, SQUARED_RADIUS), task, leave_out=["n_enclosed"]
        )
        return sum_partial_counts(
            scanned_counts.union(routed.select(*queries.columns, "n_enclosed"))
        )

    if enough is None or not index.excess_fan_out(radius_queries, SQUARED_RADIUS):
        return count_across_cells(radius_queries)
    own_cell_counts = materialize(
        sum_partial_counts(index.join_home(radius_queries, task))
    )
    below_threshold = with_radius(
        own_cell_counts.where(f"n_near < {enough}").drop("n_near"), radius
    )
    return own_cell_counts.where(f"n_near >= {enough}").union(
        count_across_cells(below_threshold)
    )


def snap_to_grid_expr(features: str, max_shift: float) -> str:
    """Build a SQL expression that snaps a vector to the centre of its grid cell, moving it by at most ``max_shift``.

    Coordinates too large to snap exactly in double precision are left unchanged.
    """
    cell_width = f"({sql.double(2 * max_shift * 0.999)} / sqrt(size({features})))"
    return f"transform({features}, value -> IF(abs(value) < {cell_width} * 1e9, rint(value / {cell_width}) * {cell_width} + 0D, value))"
