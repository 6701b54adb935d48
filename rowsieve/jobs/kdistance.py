"""Outlier detection jobs based on k-distance, the distance from a row to its k-th nearest neighbour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells, sql
from rowsieve.jobs.preparation import cleaned_points, index_valid_points
from rowsieve.operators import diagnosis, kdistance
from rowsieve.operators.cleaning import FileCleaning
from rowsieve.operators.points import split_usable, standardize
from rowsieve.operators.rows import (
    RANKING_DECIMALS,
    drop_blank_key_rows,
    get_string_columns,
)
from rowsieve.operators.univariate import find_univariate_outliers
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import evaluate_once
from rowsieve.plans.storage import materialize
from rowsieve.sources import datasets
from rowsieve.sources.datasets import MEASURE_COLUMNS
from rowsieve.sources.outputs import Outputs


def kdistance_outliers(
    spark: SparkSession,
    source: str,
    *,
    k: int = 5,
    n: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Clean a raw table (valuations by default) and return the top ``n`` rows by k-distance."""
    outliers = kdistance.kdistance_outliers(
        cleaned_points(spark, source, "valuations", output), k, n
    )
    return outliers.selectExpr("outlier_rank", "id AS row_id", "kdist", "neighbor_ids")


def kdistance_outliers_with_self(
    spark: SparkSession,
    source: str,
    *,
    k: int = 25,
    n: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Clean a raw table (donations by default) and return the top ``n`` rows by k-distance.

    Each row counts as the first of its own ``k`` nearest neighbours.
    """
    outliers = kdistance.kdistance_outliers(
        cleaned_points(spark, source, "donations", output), k, n, include_self=True
    )
    return outliers.selectExpr("outlier_rank", "id AS row_id", "kdist", "neighbor_ids")


def distinct_row_kdistance_outliers(
    spark: SparkSession,
    source: str,
    *,
    k: int = 200,
    n: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Return the top ``n`` distinct rows of a headerless numeric export by k-distance.

    A row's duplicates do not count as its neighbours. Rows with non-numeric or non-finite values are written to
    ``set_aside``, and vectors with too few neighbours to ``unscored``.
    """
    reads = drop_blank_key_rows(datasets.meter_reads(spark, source, output))
    outputs = Outputs(spark, output)
    index = index_valid_points(
        outputs,
        *split_usable(reads, datasets.ROW_ID, cells.numbers(get_string_columns(reads))),
    )
    outliers, unscored = kdistance.distinct_kdistance_outliers(index, k, n)
    outputs.write_table(
        "unscored", unscored.selectExpr("id AS row_id", "n_rows", "features")
    )
    return outliers.selectExpr("outlier_rank", "id AS row_id", "n_rows", "sq_kdist")


def standardized_kdistance_outliers(
    spark: SparkSession, source: str, *, k: int = 5, n: int = 100
) -> DataFrame:
    """Find k-distance outliers in the valuations, standardizing features so that large-scale ones do not dominate."""
    points = materialize(
        datasets.valuations_to_points(
            datasets.read_repartitioned_rows(spark, source, "valuations")
        )
    )
    outliers = kdistance.kdistance_outliers(
        standardize(points), k, n, decimals=RANKING_DECIMALS
    )
    return outliers.selectExpr("outlier_rank", "id AS row_id", "kdist")


def approx_kdistance_outliers(
    spark: SparkSession, source: str, *, k: int = 200, n: int = 100
) -> DataFrame:
    """Find the top ``n`` meter reads by k-distance for a large ``k``, without the cost of scoring every row.

    Most rows are pruned using a loose upper bound. The remaining candidates are scored exactly, so no accuracy is lost.
    """
    outliers = kdistance.kdistance_outliers(
        datasets.read_meter_points(spark, source), k, n
    )
    return outliers.selectExpr("outlier_rank", "id AS row_id", "kdist AS approx_kdist")


def peel_masked_outliers(
    spark: SparkSession, source: str, *, k: int = 5, n: int = 10, passes: int = 5
) -> DataFrame:
    """Iteratively remove the top outliers from the meter reads and rescore, to find rows masked by other outliers."""
    outliers = kdistance.iterative_kdistance_outliers(
        datasets.read_meter_points(spark, source), k, n, passes
    )
    return outliers.toDF("row_id", "round_no", "outlier_rank", "kdist")


def explain_outliers(
    spark: SparkSession, source: str, *, k: int = 5, n: int = 10
) -> DataFrame:
    """Report which features distinguish each top outlier in the valuations from its neighbours."""
    valuations = datasets.read_repartitioned_rows(spark, source, "valuations")
    column_name_expr = f"{sql.string_array(datasets.valuation_numeric_columns(valuations))}[axis] AS column_name"
    explanations = diagnosis.explain_outliers(
        datasets.valuations_to_points(valuations), k, n
    )
    return explanations.selectExpr(
        "id AS row_id",
        column_name_expr,
        "outlier_rank",
        "own_value",
        "neighbor_mean",
        "share",
    )


def kdistance_scores(
    spark: SparkSession,
    source: str,
    *,
    ks: Sequence[int] = (5, 24, 200),
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Compute the k-distance of every row of a numeric table (wells by default) for each k in ``ks``."""
    points = datasets.numeric_points(spark, source, id_column, measures)
    return kdistance.kdistance_scores(points, ks).withColumnRenamed("id", id_column)


def kdistance_curve(
    spark: SparkSession,
    source: str,
    *,
    min_samples: int = 3,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Return the sorted radii at which rows (wells by default) become core points, for choosing DBSCAN's ``eps``."""
    curve = kdistance.kdistance_curve(
        datasets.numeric_points(spark, source, id_column, measures), min_samples - 1
    )
    return curve.toDF("percent", "radius", "n_core")


def outliers_in_every_file(
    spark: SparkSession,
    source: str,
    *,
    k: int = 5,
    n: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Clean all portal files and return the top ``n`` k-distance outliers per file, in a single run.

    Files that cannot be scored are listed in ``skipped_files`` with the reason.
    """
    cleaning = FileCleaning(datasets.export_files(spark, source))
    index = PointIndex(cleaning.points)
    skipped_files = cleaning.readiness(index.points, k + 1).where(
        "skip_reason IS NOT NULL"
    )
    Outputs(spark, output).write_table("skipped_files", skipped_files)
    outliers = kdistance.kdistance_outliers_per_group(index, k, n, RANKING_DECIMALS)
    return outliers.selectExpr(
        "group_key AS file_id", "outlier_rank", "id AS line_id", "kdist"
    )


def cell_outliers_by_column(
    spark: SparkSession, source: str, *, k: int = 5, n: int = 10
) -> DataFrame:
    """Find outlying cells by running univariate k-distance detection on each column of each file."""
    file_cells = datasets.export_files(spark, source).cells
    numeric_cells = evaluate_once(file_cells.rows, "value", cells.number("cell")).where(
        cells.is_finite("value")
    )
    outliers = find_univariate_outliers(
        numeric_cells.selectExpr(*file_cells.keys, "line_id AS id", "value"),
        file_cells.keys,
        k,
        n,
    )
    return outliers.selectExpr(
        *file_cells.keys,
        "id AS line_id",
        "outlier_rank",
        "value AS cell_value",
        "kdist",
    )
