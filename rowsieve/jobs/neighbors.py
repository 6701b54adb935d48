"""Jobs that compute nearest neighbours and pairwise distances for downstream jobs and analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowsieve.operators import kdistance, neighbors, pairs
from rowsieve.operators.approx_neighbors import approx_knn_join
from rowsieve.operators.points import standardize, to_points
from rowsieve.operators.radius import radius_join
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.storage import materialize
from rowsieve.sources import datasets
from rowsieve.sources.datasets import MEASURE_COLUMNS, ROW_ID
from rowsieve.sources.outputs import Outputs


def knn_graph(
    spark: SparkSession,
    source: str,
    *,
    k: int = 20,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
    output: str | None = None,
) -> DataFrame:
    """Build the exact k-nearest-neighbour graph of a numeric table (wells by default) and write it to ``graph``."""
    edges = neighbors.explode_edges(
        neighbors.knn_join(
            datasets.numeric_points(spark, source, id_column, measures, output), k
        )
    )
    return Outputs(spark, output).write_table(
        "graph", edges.withColumnRenamed("id", id_column)
    )


def knn_lookup(spark: SparkSession, source: str, *, k: int = 25) -> DataFrame:
    """Look up the ``k`` nearest registered wells for each newly filed well."""
    graph = neighbors.knn_lookup(
        datasets.read_filing_points(spark, source),
        datasets.read_well_points(spark, source),
        k,
    )
    return neighbors.explode_edges(graph).withColumnRenamed("id", "well_id")


def approx_knn_graph(
    spark: SparkSession, source: str, *, k: int = 20, tolerance: float = 0.15
) -> DataFrame:
    """Build an approximate k-nearest-neighbour graph of the valuations over all their standardized features.

    At this dimensionality an exact search compares most pairs. This job instead searches random fixed-size partitions
    of the points until further ones change at most the fraction ``tolerance`` of the graph. The reported distances are
    exact.
    """
    points = materialize(
        datasets.valuations_to_points(
            datasets.read_repartitioned_rows(spark, source, "valuations")
        )
    )
    graph = approx_knn_join(standardize(points), k, tolerance=tolerance)
    return neighbors.explode_edges(graph.rows).withColumnRenamed("id", ROW_ID)


def nearest_different_row(spark: SparkSession, source: str) -> DataFrame:
    """Find each meter read's nearest neighbour with different values, so that duplicates cannot mask an outlier."""
    nearest = kdistance.find_nearest_distinct(datasets.read_meter_points(spark, source))
    return nearest.toDF(ROW_ID, "other_id", "sq_dist", "n_equal")


def radius_pairs(
    spark: SparkSession, source: str, *, radius: float = 1000.0
) -> DataFrame:
    """List all ordered pairs of wells within ``radius`` of each other, including self-pairs."""
    index = PointIndex(datasets.read_well_points(spark, source))
    return radius_join(index.points, index, radius).withColumnRenamed("id", "well_id")


def pairwise_distances_by_lease(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full pairwise distance matrix of the wells on each lease."""
    leased_wells = datasets.read_wells(spark, source).where("lease_id IS NOT NULL")
    matrices = pairs.compute_distance_matrices(
        to_points(leased_wells, "well_id", MEASURE_COLUMNS, "lease_id AS group_key")
    )
    return matrices.selectExpr(
        "id AS well_id", "other_id", "group_key AS lease_id", "sq_dist", "dist"
    )


def approx_pair_distance_quantiles(
    spark: SparkSession, source: str, *, seed: int = 0
) -> DataFrame:
    """Estimate the percentiles of the pairwise distances between wells, to help choose distance thresholds."""
    return pairs.estimate_distance_percentiles(
        datasets.read_well_points(spark, source), seed=seed
    )
