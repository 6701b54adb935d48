"""Outlier detection jobs based on the local outlier factor (LOF)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells
from rowsieve.jobs.preparation import cleaned_points, index_valid_points
from rowsieve.operators import lof
from rowsieve.operators.points import split_usable
from rowsieve.operators.rows import RANKING_DECIMALS, top_outliers
from rowsieve.plans.shaping import repartition_if_small
from rowsieve.sources import datasets
from rowsieve.sources.datasets import MEASURE_COLUMNS
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import read_raw


def lof_outliers(
    spark: SparkSession,
    source: str,
    *,
    k: int = 20,
    n: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Clean a raw table (valuations by default) and return the top ``n`` rows by LOF over ``k`` neighbours."""
    outliers = lof.lof_outliers(
        cleaned_points(spark, source, "valuations", output), k, n
    )
    return outliers.selectExpr("outlier_rank", "id AS row_id", "lof")


def lof_outliers_with_self(
    spark: SparkSession,
    source: str,
    *,
    k: int = 25,
    n: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Clean a raw table (crashes by default) and return the top ``n`` rows by LOF over ``k`` neighbours.

    Each row counts as one of its own ``k`` nearest neighbours.
    """
    outliers = lof.lof_outliers(
        cleaned_points(spark, source, "crashes", output), k, n, include_self=True
    )
    return outliers.selectExpr("outlier_rank", "id AS row_id", "lof")


def lof_scores(spark: SparkSession, source: str, *, k: int = 20) -> DataFrame:
    """Compute the k-distance, local reachability density and LOF of every meter read.

    Results are exact even for large groups of duplicate reads.
    """
    return lof.lof_scores(
        datasets.read_meter_points(spark, source), k
    ).withColumnRenamed("id", "row_id")


def approx_lof_scores(
    spark: SparkSession, source: str, *, k: int = 20, tolerance: float = 0.02
) -> DataFrame:
    """Estimate each valuation's LOF from approximate neighbours, whose error rate is well below ``tolerance``."""
    points = datasets.valuations_to_points(
        datasets.read_repartitioned_rows(spark, source, "valuations")
    )
    return lof.approx_lof_scores(points, k, tolerance=tolerance).selectExpr(
        "id AS row_id", "lof AS approx_lof"
    )


def lof_over_k_range(
    spark: SparkSession,
    source: str,
    *,
    ks: Sequence[int] = (5, 10, 15, 20, 24),
    n: int = 100,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Rank rows (wells by default) by their maximum LOF across ``ks``, to reduce sensitivity to the choice of k."""
    points = datasets.numeric_points(spark, source, id_column, measures)
    scores = lof.lof_over_range(points, ks).selectExpr(
        "*", "array_max(lofs) AS max_lof"
    )
    outliers = top_outliers(scores, "max_lof", n, decimals=RANKING_DECIMALS)
    return outliers.select(
        "outlier_rank", outliers.id.alias(id_column), "lofs", "max_lof"
    )


def lof_per_neighborhood(
    spark: SparkSession, source: str, *, k: int = 20, n: int = 10, min_rows: int = 6
) -> DataFrame:
    """Return the top ``n`` valuations by LOF within each city neighbourhood."""
    group_key_expr = f"{cells.null_to_empty('condo_neighborhood')} AS group_key"
    points = datasets.valuations_to_points(
        datasets.read_repartitioned_rows(spark, source, "valuations"), group_key_expr
    )
    outliers = lof.lof_outliers_per_group(points, k, n, min_rows)
    return outliers.selectExpr(
        "group_key AS neighborhood", "outlier_rank", "id AS row_id", "lof"
    )


def lof_score_new_rows(spark: SparkSession, source: str, *, k: int = 20) -> DataFrame:
    """Score newly filed wells against the registered wells, without adding them to the reference set."""
    scores = lof.lof_of_new_points(
        datasets.read_filing_points(spark, source),
        datasets.read_well_points(spark, source),
        k,
    )
    return scores.selectExpr("id AS well_id", "kdist", "lof")


def embedding_outliers(
    spark: SparkSession,
    source: str,
    *,
    k: int = 20,
    dimensions: int = 64,
    output: str | None = None,
) -> DataFrame:
    """Score embeddings by k-distance and LOF. Vectors with the wrong length or invalid values go to ``set_aside``."""
    embeddings = repartition_if_small(
        read_raw(spark, source, "embeddings", "vec_id"), "vec_id"
    )
    valid_and_invalid = split_usable(
        embeddings, "vec_id", "CAST(embedding AS ARRAY<DOUBLE>)", size=dimensions
    )
    return lof.lof_scores(
        index_valid_points(Outputs(spark, output), *valid_and_invalid), k
    ).selectExpr("id AS vec_id", "kdist", "lof")
