"""DBSCAN clustering for files without a declared schema, using each file's own numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowsieve.functions import cells, sql
from rowsieve.operators.dbscan import DensityClusters
from rowsieve.operators.profile import is_sparse_expr
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import (
    Stored,
    materialize_with_stats,
    materialize_with_subset,
)


def find_measure_columns(
    lines: DataFrame, headers: DataFrame, requested_columns: Sequence[str] = ()
) -> Stored:
    """Return the ``measures`` and their positions (``places``), or a ``skip_reason``, for each file in ``headers``.

    Measures are the ``requested_columns`` if given, and otherwise all non-sparse columns without non-numeric values.
    """
    column_stats = aggregate(
        lines.selectExpr("file_id", "posexplode(cells) AS (place, cell)"),
        ["file_id", "place"],
        n_rows="count(*)",
        n_missing=f"count_if({cells.is_missing('cell')})",
        has_text=f"bool_or({cells.is_non_number('cell')})",
    )
    numeric_positions = f"sort_array(collect_list(place) FILTER (WHERE NOT has_text AND NOT {is_sparse_expr()}))"
    is_requested = (
        f"array_contains({sql.string_array(requested_columns)}, column_names[place])"
    )
    positions = (
        f"filter(sequence(0, size(column_names) - 1), place -> {is_requested})"
        if requested_columns
        else "numeric"
    )
    reason = """CASE WHEN column_names IS NULL THEN 'no_header'
                     WHEN numeric IS NULL THEN 'no_data_lines'
                     WHEN size(places) = 0 THEN 'no_measures' END"""
    measures_df = headers.join(
        aggregate(column_stats, ["file_id"], numeric=numeric_positions),
        "file_id",
        "left",
    )
    measures_df = measures_df.selectExpr("*", f"{positions} AS places").selectExpr(
        "file_id",
        "places",
        "transform(places, place -> column_names[place]) AS measures",
        f"{reason} AS skip_reason",
    )
    return materialize_with_stats(measures_df)


def cluster_lines(
    lines: DataFrame, measures: Stored, eps: float, min_samples: int
) -> DataFrame:
    """Cluster each file that has ``measures`` independently, returning ``(line_id, file_id, role, cluster)``.

    A line with any measure that is not a finite number gets the role ``incomplete`` and, like noise, a null cluster.
    """
    joined = join_lookup(
        lines, measures.drop("measures"), ["file_id"], unique="line_id"
    ).where("skip_reason IS NULL")
    features = f"transform(places, place -> {cells.number('cells[place]')}) AS features"
    is_complete = cells.all_finite("features")
    rows, points = materialize_with_subset(
        joined.selectExpr("line_id AS id", "file_id AS group_key", features),
        is_complete,
    )
    labels = DensityClusters(PointIndex(points), eps, min_samples).labels()
    labels = labels.selectExpr(
        "id", "group_key", "role", "IF(role = 'noise', NULL, cluster)"
    )
    incomplete = rows.where(f"NOT {is_complete}").selectExpr(
        "id", "group_key", "'incomplete'", "NULL"
    )
    return labels.union(incomplete).toDF("line_id", "file_id", "role", "cluster")
