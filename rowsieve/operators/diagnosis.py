"""Outlier explanation and imputation based on nearest neighbors."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import cells, sql
from rowsieve.functions.distances import kth_distance
from rowsieve.operators.kdistance import kdistance_outliers
from rowsieve.operators.neighbors import knn_lookup
from rowsieve.plans import limits
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import (
    materialize,
    materialize_with_stats,
    materialize_with_subset,
)

# Maximum number of missing-value patterns that get a dedicated index.
MAX_PROJECTIONS = 16


def explain_outliers(
    points: DataFrame | PointIndex, k: int = 5, n: int = 10
) -> DataFrame:
    """Compute per-feature distance contributions for the top ``n`` k-distance outliers.

    Returns one row per outlier and ``axis``, with its ``own_value``, the ``neighbor_mean``, and the axis's ``share``
    of the total squared distance to the ``k`` neighbors.
    """
    index = PointIndex.of(points)
    neighborhoods = kdistance_outliers(index, k, n).selectExpr(
        "id AS outlier",
        "outlier_rank",
        "explode(array_prepend(neighbor_ids, id)) AS id",
    )
    # The n outliers with k neighbors each are small enough to broadcast.
    feature_values = index.points.join(F.broadcast(neighborhoods), "id").selectExpr(
        "outlier",
        "outlier_rank",
        "id = outlier AS is_own",
        "posexplode(features) AS (axis, value)",
    )
    axis_stats = aggregate(
        feature_values,
        ["outlier AS id", "outlier_rank", "axis"],
        own_value="max(value) FILTER (WHERE is_own)",
        neighbor_mean="avg(value) FILTER (WHERE NOT is_own)",
        others="collect_list(value) FILTER (WHERE NOT is_own)",
    ).selectExpr(
        "*",
        "aggregate(others, 0D, (total, other) -> total + pow(own_value - other, 2)) AS part",
    )
    share_expr = (
        "coalesce(try_divide(part, sum(part) OVER (PARTITION BY id)), 0D) AS share"
    )
    return axis_stats.selectExpr(
        "id", "outlier_rank", "axis", "own_value", "neighbor_mean", share_expr
    )


def compute_neighbor_mean(
    queries: DataFrame, donors: DataFrame, value_column: str, k: int = 5
) -> DataFrame:
    """Return the ``neighbor_ids`` of each query's ``k`` nearest donors and the ``mean`` of their ``value_column``."""
    stored_donors = materialize_with_stats(donors)
    graph = materialize(knn_lookup(queries, PointIndex(stored_donors), k))
    neighbor_pairs = graph.selectExpr(
        "id AS query", "neighbor_ids", "explode_outer(neighbor_ids) AS id"
    )
    donor_values = join_lookup(
        neighbor_pairs,
        stored_donors.drop("features"),
        ["id"],
        unique="query",
        how="left",
    )
    return aggregate(
        donor_values, ["query AS id", "neighbor_ids"], mean=f"avg({value_column})"
    )


def measure_zero_fill_effect(points: DataFrame, k: int = 5) -> DataFrame:
    """Compare each incomplete point's k-distance to the complete points with missing values zero-filled and ignored.

    Missing values are NaN here. Returns ``n_gaps``, ``filled_kdist`` and ``known_kdist`` for incomplete points with
    at least one non-missing feature.
    """
    missing_count_expr = "size(filter(features, value -> isnan(value))) AS n_gaps"
    all_points, complete = materialize_with_subset(
        points.selectExpr("*", missing_count_expr), "n_gaps = 0"
    )
    index = PointIndex(complete.drop("n_gaps"))
    incomplete = all_points.where("n_gaps BETWEEN 1 AND size(features) - 1")
    filled = incomplete.selectExpr(
        "id",
        "n_gaps",
        "features AS gapped",
        f"{cells.fill_non_finite('features', 0)} AS features",
    )
    unfilled = knn_lookup(filled, index, k, carry=["n_gaps", "gapped"]).selectExpr(
        "id", "n_gaps", "gapped AS features", f"{kth_distance(k)} AS filled_kdist"
    )
    graph = _lookup_ignoring_missing(
        unfilled, index, k, carry=["n_gaps", "filled_kdist"]
    )
    return graph.selectExpr(
        "id", "n_gaps", "filled_kdist", f"{kth_distance(k)} AS known_kdist"
    )


def _lookup_ignoring_missing(
    queries: DataFrame, index: PointIndex, k: int, carry: list[str]
) -> DataFrame:
    """Run a kNN lookup that ignores each query's missing features.

    A query must search both sides of every partition split on a missing axis. When many queries share the same
    missing-value pattern, it is cheaper to repartition the indexed points on the remaining axes only.
    """
    if index.is_broadcast:
        return knn_lookup(queries, index, k, carry=carry)
    pending = materialize(
        queries.selectExpr("*", "transform(features, value -> isnan(value)) AS gaps")
    )
    frequent_patterns = (
        pending.groupBy("gaps")
        .count()
        .where(f"count > {limits.max_task_rows(index.spark) // 16}")
    )
    graphs = []
    for row in frequent_patterns.orderBy(F.desc("count")).take(MAX_PROJECTIONS):
        has_pattern = f"gaps = {sql.array(map(str, row.gaps), 'BOOLEAN')}"
        projection = sql.array(
            (
                f"features[{axis}]"
                for axis, is_missing in enumerate(row.gaps)
                if not is_missing
            ),
            "DOUBLE",
        )
        query_df, reference_df = (
            df.withColumn("features", F.expr(projection))
            for df in (pending.where(has_pattern), index.points)
        )
        graphs.append(knn_lookup(query_df, reference_df, k, carry=carry))
        pending = pending.where(f"NOT ({has_pattern})")
    return reduce(
        DataFrame.unionByName, graphs, knn_lookup(pending, index, k, carry=carry)
    )
