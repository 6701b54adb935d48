"""Spatiotemporal outliers: points with too few neighbours within a radius and a time window."""

from pyspark.sql import DataFrame

from rowsieve.operators.radius import radius_join, snap_to_grid_expr
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate, top_n_per_group


def find_spatiotemporal_outliers(
    points: DataFrame, radius: float, time_window: int, min_count: int
) -> DataFrame:
    """Return the points flagged ``in_question`` that have fewer than ``min_count`` neighbours, counting themselves.

    A neighbour is within ``radius`` in space and within ``time_window`` on the integer column ``time``. The result has
    ``id`` and the neighbour count ``n_near``.

    Points in the same time bucket and small grid cell are all mutual neighbours, so cells with enough points are pruned
    up front. Few candidates per cell remain, which keeps the pair count linear in the input size at any density.
    """
    index = PointIndex(
        points.selectExpr(
            "*", f"(time - pmod(time, {time_window})) DIV {time_window} AS group_key"
        )
    )
    gridded = index.points.selectExpr(
        "*", f"{snap_to_grid_expr('features', radius / 2)} AS spot"
    )
    capped = top_n_per_group(gridded, ["group_key", "spot"], "id", min_count, "place")
    with_cell_counts = capped.selectExpr(
        "*", "count(*) OVER (PARTITION BY group_key, spot) AS n_sharing"
    )
    candidates = with_cell_counts.where(
        f"in_question AND n_sharing < {min_count}"
    ).selectExpr(
        "id",
        "features",
        "time",
        "explode(sequence(group_key - 1, group_key + 1)) AS group_key",
    )
    pairs = radius_join(candidates, index, radius, carry=["id", "time"], fetch=["time"])
    counts = aggregate(
        pairs.where(f"abs(time - neighbor_time) <= {time_window}"),
        ["id"],
        n_near="count(*)",
    )
    return counts.where(f"n_near < {min_count}")
