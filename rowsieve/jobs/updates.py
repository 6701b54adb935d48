"""Jobs that incrementally update a stored table.

The first run with an ``output`` writes the initial table there. Each run then writes only the rows changed by its
feed, so the jobs are idempotent: rerunning with the same feed writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.operators import corrections, refresh
from rowsieve.operators.dbscan import DensityClusters
from rowsieve.operators.lof import lof_from_graph
from rowsieve.operators.neighbors import knn_join
from rowsieve.operators.points import all_finite_expr, feature_vector_expr
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.storage import materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.datasets import CRASH_COLUMNS, MEASURE_COLUMNS
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import read_with_schema
from rowsieve.sources.versioned import KeyedTable


def merge_crash_corrections(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Merge the corrections feed into the stored ``crashes`` table, maintaining each report's count of blank cells.

    The latest edit of each report is applied, regardless of arrival order. Invalid messages go to ``quarantine``.
    """
    outputs = Outputs(spark, output)
    table = outputs.keyed_table("crashes", ["row_id"])
    if table.last_version() < 0:
        table.write(
            corrections.build_initial_rows(
                datasets.read_data_rows(spark, source, "crashes"), CRASH_COLUMNS
            )
        )
    messages = read_with_schema(spark, source, "crash_feed", datasets.CRASH_FEED_SCHEMA)
    outputs.write_table(
        "quarantine", messages.where(f"NOT ({corrections.IS_VALID_MESSAGE})").distinct()
    )
    changes = materialize_with_stats(
        corrections.get_latest_changes(table.read(), messages, CRASH_COLUMNS)
    )
    if changes.n_rows:
        table.write(changes.rows)
    return (
        table.read()
        .where("NOT is_deleted")
        .select("row_id", "msg_id", "n_blank", *CRASH_COLUMNS)
    )


def refresh_neighbor_scores(
    spark: SparkSession, source: str, *, k: int = 20, output: str | None = None
) -> DataFrame:
    """Incrementally update the k-distances and local outlier factors stored in ``scores`` with the new filings.

    ``old_kdist`` is the well's k-distance in the initial version of the table.
    """
    outputs = Outputs(spark, output)
    outputs.pin(k=k)
    table = outputs.keyed_table("scores", ["id"])
    if table.last_version() < 0:
        index = PointIndex(datasets.read_well_points(spark, source))
        index.require_rows(k + 1)
        table.write(_with_lof_scores(knn_join(index, k, carry=["features"]), k))
    changes = refresh.filter_changed_points(
        table.read(), _read_well_updates(spark, source)
    )
    if changes.n_rows:
        _write_changed_rows(
            table, _with_lof_scores(refresh.refresh_graph(table.read(), changes, k), k)
        )
    initial_scores = table.read(before=1).selectExpr("id", "kdist AS old_kdist")
    return (
        table.read()
        .join(initial_scores, "id", "left")
        .selectExpr("id AS well_id", "kdist", "lof", "old_kdist")
    )


def refresh_dbscan_labels(
    spark: SparkSession,
    source: str,
    *,
    eps: float = 1000.0,
    min_samples: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the DBSCAN labels stored in ``labels`` with the new filings.

    Returns the wells whose role or cluster differs from the initial version of the table.
    """
    outputs = Outputs(spark, output)
    outputs.pin(eps=eps, min_samples=min_samples)
    table = outputs.keyed_table("labels", ["id"])
    if table.last_version() < 0:
        table.write(
            DensityClusters(
                datasets.read_well_points(spark, source), eps, min_samples
            ).labelled_points()
        )
    changes = refresh.filter_changed_points(
        table.read(), _read_well_updates(spark, source)
    )
    if changes.n_rows:
        _write_changed_rows(
            table, refresh.refresh_labels(table.read(), changes, eps, min_samples)
        )
    return refresh.diff_by_id(
        table.read(before=1), table.read(), ["role", "cluster"]
    ).selectExpr(
        "id AS well_id",
        "old_role",
        "old_cluster",
        "role AS new_role",
        "cluster AS new_cluster",
    )


def _read_well_updates(spark: SparkSession, source: str) -> DataFrame:
    """Read the filings as updates. An incomplete filing has null features, which deletes its well from the scores."""
    features_expr = f"IF({all_finite_expr(MEASURE_COLUMNS)}, {feature_vector_expr(MEASURE_COLUMNS)}, NULL) AS features"
    return datasets.read_filings(spark, source).selectExpr(
        "well_id AS id", features_expr
    )


def _with_lof_scores(graph: DataFrame, k: int) -> DataFrame:
    materialized = materialize_with_stats(graph)
    return materialized.rows.join(lof_from_graph(materialized, k).drop("lrd"), "id")


def _write_changed_rows(table: KeyedTable, updated_df: DataFrame) -> None:
    value_columns = [name for name in updated_df.columns if name != "id"]
    changed_rows = refresh.diff_by_id(table.read(), updated_df, value_columns)
    table.write(changed_rows.select("id", *value_columns), deleted="features IS NULL")
