"""Jobs for k-means clustering and outlier detection by distance to the nearest cluster centre."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells
from rowsieve.functions.distances import vector_array
from rowsieve.operators import centers, grouped_kmeans, kmeans
from rowsieve.operators.centers import Centers, assign_clusters
from rowsieve.operators.column_types import with_inferred_types
from rowsieve.operators.encoding import Encoder, fit_typed_encoder
from rowsieve.operators.points import drop_zero_rows, to_points
from rowsieve.operators.rows import query_temp_view, top_outliers
from rowsieve.plans.shaping import evaluate_once, repartition_if_small
from rowsieve.plans.storage import materialize, materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.datasets import MEASURE_COLUMNS, ROW_ID
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import read_raw

FARTHEST_WELLS_SQL = "SELECT * FROM sd ORDER BY dist DESC, well_id LIMIT 20"
DISTANCES_BY_DISTRICT_SQL = """
    SELECT coalesce(input_rows.district, '') AS district, count(*) AS n_rows,
           avg(sd.dist) AS mean_dist, max(sd.dist) AS max_dist,
           min_by(row_id, struct(-sd.dist, row_id)) AS farthest_row_id,
           (SELECT sort_array(collect_list(struct(cluster, center))).center FROM centers) AS centers
    FROM sd JOIN input_rows USING (row_id)
    GROUP BY 1
"""
EXAM_MEASURES = (
    "tested",
    "mean_score",
    "level1_count",
    "level2_count",
    "level3_count",
    "level4_count",
    "pass_pct",
)


def kmeans_outliers(
    spark: SparkSession,
    source: str,
    *,
    k: int = 4,
    n: int = 20,
    seed: int = 0,
    view: str = "sd",
    statement: str | None = None,
) -> DataFrame:
    """Fit k-means on a raw table (exam results by default) and return the ``n`` rows farthest from their centre.

    All scored rows are registered as the temporary view ``view``, with ``dist`` and one named column per feature. If
    an SQL ``statement`` over that view is given, its result is returned instead.
    """
    scored, vector_expr, fitted_centers = _fit_and_register_view(
        _read_raw_exam_results(spark, source), k, seed, view
    )
    if statement:
        return spark.sql(statement)
    return top_outliers(scored, "dist", n).selectExpr(
        "outlier_rank",
        "id AS row_id",
        f"{vector_expr} AS features",
        "dist",
        f"{vector_array(fitted_centers.vectors)} AS centers",
    )


def sql_on_learned_scores(
    spark: SparkSession,
    source: str,
    *,
    statement: str = DISTANCES_BY_DISTRICT_SQL,
    k: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Run an SQL ``statement`` over the k-means scores of a raw table; by default, aggregate distances by district.

    The available views are ``sd``, with ``row_id``, ``dist`` and one named column per feature; ``input_rows``, the raw
    input table; and ``centers``, with each ``cluster`` and its ``center``.
    """
    raw_df = _read_raw_exam_results(spark, source)
    *_, fitted_centers = _fit_and_register_view(raw_df, k, seed, "sd")
    raw_df.createOrReplaceTempView("input_rows")
    return query_temp_view(
        fitted_centers.table(spark).toDF("cluster", "center"), statement, "centers"
    )


def kmeans_cost_sweep(
    spark: SparkSession, source: str, *, max_k: int = 10, seed: int = 0
) -> DataFrame:
    """Fit k-means on the exam results for every k up to ``max_k`` and report each cost, to help choose k."""
    points, encoder = _encode_points(_read_raw_exam_results(spark, source))
    return kmeans.kmeans_sweep(
        points, range(1, max_k + 1), seed=seed, n_indicators=encoder.n_indicators
    )


def kmeans_center_report(
    spark: SparkSession,
    source: str,
    *,
    ks: Sequence[int] = (3, 4),
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Return the centres fitted on the exam results for each k in ``ks``, and write the feature names to ``report``."""
    points, encoder = _encode_points(_read_raw_exam_results(spark, source, output))
    Outputs(spark, output).report(feature_names=encoder.feature_names)
    return kmeans.cluster_centers(
        points, ks, seed=seed, n_indicators=encoder.n_indicators
    )


def kmeans_per_district(
    spark: SparkSession, source: str, *, k: int = 4, seed: int = 0
) -> DataFrame:
    """Fit one model per district on the exam measures, and score each row against its district's centres."""
    exam_results = repartition_if_small(_read_raw_exam_results(spark, source), ROW_ID)
    complete_rows = evaluate_once(
        exam_results, "features", cells.numbers(EXAM_MEASURES)
    ).where(cells.all_finite("features"))
    points = materialize(
        complete_rows.selectExpr(
            "row_id AS id",
            "features",
            f"{cells.null_to_empty('district')} AS group_key",
        )
    )
    scored = grouped_kmeans.cluster_per_group(points, k, seed=seed)
    return scored.selectExpr(
        "id AS row_id", "group_key AS district", "centers", "cluster", "dist"
    )


def kmeans_saved_model_scoring(
    spark: SparkSession,
    source: str,
    *,
    k: int = 4,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Score newly filed wells against cluster centres fitted on the registered wells.

    The centres are saved as ``model``. If ``output`` already contains a model, it is reused without refitting.
    """

    def fit_centers() -> dict:
        return asdict(
            kmeans.fit_kmeans(datasets.read_well_points(spark, source), [k], seed=seed)[
                k
            ].centers
        )

    model = Centers(**Outputs(spark, output).saved("model", fit_centers))
    return assign_clusters(
        datasets.read_filing_points(spark, source), model
    ).selectExpr(
        "id AS well_id",
        f"{vector_array(model.vectors)} AS centers",
        "int(cluster) AS cluster",
        "dist",
    )


def assign_nearest_center(spark: SparkSession, source: str) -> DataFrame:
    """Assign every well to the nearest analyst-supplied centre."""
    assignments = centers.assign_clusters_from_table(
        _scan_complete_wells(spark, source), datasets.read_center_points(spark, source)
    )
    return assignments.selectExpr("id AS well_id", "cluster AS center_id", "dist")


def center_costs(spark: SparkSession, source: str) -> DataFrame:
    """Compute the per-cluster cost of assigning the wells to the analyst-supplied centres."""
    costs = centers.compute_cluster_costs(
        _scan_complete_wells(spark, source), datasets.read_center_points(spark, source)
    )
    return costs.selectExpr(
        "cluster AS center_id",
        "n_points AS n_wells",
        "sum_dist",
        "sum_sq_dist",
        "max_dist",
    )


def query_scored_view(
    spark: SparkSession, source: str, *, statement: str = FARTHEST_WELLS_SQL
) -> DataFrame:
    """Run an SQL ``statement`` over the view ``sd``: the complete wells with ``dist`` to their nearest centre."""
    wells = datasets.read_wells(spark, source)
    scored = centers.assign_clusters_from_table(
        to_points(wells, "well_id", MEASURE_COLUMNS, "*"),
        datasets.read_center_points(spark, source),
    )
    return query_temp_view(scored.select(*wells.columns, "dist"), statement)


def kmeans_from_given_centers(
    spark: SparkSession, source: str, *, max_iter: int = 10, output: str | None = None
) -> DataFrame:
    """Run k-means on the wells, initialized with the analyst-supplied centres so that the fit is reproducible.

    Each iteration is saved as a version of ``centers``, and a rerun resumes from the last completed iteration.
    """
    points = _scan_complete_wells(spark, source)
    outputs = Outputs(spark, output)
    last_iteration = max(outputs.folder("centers").last_number(), 0)
    initial_centers = fitted_centers = (
        Centers(**outputs.read_json("centers"))
        if last_iteration
        else datasets.well_centers(spark, source)
    )
    for iteration, fitted_centers in enumerate(
        centers.lloyd_iterations(points, initial_centers, max_iter - last_iteration),
        last_iteration + 1,
    ):
        outputs.write_json("centers", asdict(fitted_centers), version=iteration)
    return centers.compute_cluster_costs(
        points, fitted_centers.table(spark)
    ).selectExpr(
        "cluster AS center_id",
        "center",
        "n_points AS n_wells",
        "sum_dist",
        "sum_sq_dist",
    )


def trimmed_kmeans_outliers(
    spark: SparkSession, source: str, *, share: float = 0.01, max_iter: int = 10
) -> DataFrame:
    """Run trimmed k-means from the analyst-supplied centres and return the trimmed wells.

    The fraction ``share`` of wells farthest from their nearest centre is excluded from the fit.
    """
    outliers = centers.trimmed_outliers(
        _scan_complete_wells(spark, source),
        datasets.well_centers(spark, source),
        share,
        max_iter,
    )
    return outliers.selectExpr("id AS well_id", "cluster AS center_id", "dist")


def _scan_complete_wells(spark: SparkSession, source: str) -> DataFrame:
    """Read the complete wells as points. The downstream work is too cheap to justify a shuffle or a checkpoint."""
    return to_points(datasets.read_wells(spark, source), "well_id", MEASURE_COLUMNS)


def _read_raw_exam_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    return read_raw(spark, source, "exam_results", ROW_ID, output)


def _fit_and_register_view(
    raw_df: DataFrame, k: int, seed: int, view: str
) -> tuple[DataFrame, str, Centers]:
    """Fit k-means on a raw table and register the scored rows as the temporary view ``view``.

    Returns the scored points, the SQL expression for their full feature vector, and the fitted centres.
    """
    points, encoder = _encode_points(raw_df)
    materialized = materialize_with_stats(points)
    model = kmeans.fit_kmeans(
        materialized, [k], seed=seed, n_indicators=encoder.n_indicators
    )[k]
    scored = kmeans.score_points(materialized.rows, model)
    vector_expr = encoder.vector("features", "indicators")
    encoder.unpack(
        scored.withColumnRenamed("id", ROW_ID), vector_expr, [ROW_ID, "dist"]
    ).createOrReplaceTempView(view)
    return scored, vector_expr, model.centers


def _encode_points(raw_df: DataFrame) -> tuple[DataFrame, Encoder]:
    typed_df = with_inferred_types(repartition_if_small(raw_df, ROW_ID))
    encoder = fit_typed_encoder(typed_df, ROW_ID)
    return drop_zero_rows(encoder.points(typed_df, ROW_ID)), encoder
