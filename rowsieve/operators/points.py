"""Convert rows into the points that the detectors take as input: a unique ``id`` and finite ``features``.

Features are not scaled unless ``standardize`` is called, so the columns with the largest values dominate distances.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rowsieve.functions import cells, sql
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.shaping import aggregate, evaluate_once
from rowsieve.plans.storage import (
    Stored,
    materialize_with_stats,
    materialize_with_subset,
)

IS_ZERO_VECTOR = "forall(features, value -> value = 0)"


def all_finite_expr(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether all the given numeric columns are finite."""
    return sql.all_of([cells.is_finite(sql.quote(name)) for name in columns])


def feature_vector_expr(columns: Sequence[str]) -> str:
    """Build a SQL expression that assembles the given numeric columns into a vector, normalizing -0 to 0."""
    return sql.array((f"double({sql.quote(name)}) + 0D" for name in columns), "DOUBLE")


def to_points(
    df: DataFrame, id_column: str, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Convert the rows whose numeric ``columns`` are all finite to points, also selecting the SQL ``extra_exprs``."""
    id_expr = f"bigint({sql.quote(id_column)}) AS id"
    return df.where(all_finite_expr(columns)).selectExpr(
        id_expr, f"{feature_vector_expr(columns)} AS features", *extra_exprs
    )


def split_usable(
    df: DataFrame,
    id_column: str,
    features: str,
    labels: str | None = None,
    *,
    size: int | None = None,
) -> tuple[Stored, DataFrame]:
    """Split ``df`` in one pass into valid points, whose features are all finite, and the rejected input rows.

    ``features`` and ``labels`` are SQL expressions over ``df``. With ``size``, a vector must also have that length.
    """
    is_usable = cells.all_finite("_features") + (
        f" AND size(_features) = {size}" if size else ""
    )
    original_row = f"struct({', '.join(map(sql.quote, df.columns))})"
    flagged = evaluate_once(df, "_features", features).selectExpr(
        f"bigint({sql.quote(id_column)}) AS id",
        "_features AS features",
        *([f"{labels} AS labels"] if labels else []),
        f"IF({is_usable}, NULL, {original_row}) AS unusable",
    )
    all_rows, points = materialize_with_subset(flagged, "unusable IS NULL")
    return points.drop("unusable"), all_rows.where("unusable IS NOT NULL").select(
        "unusable.*"
    )


def drop_zero_rows(points: DataFrame) -> DataFrame:
    """Drop points with all-zero features and no ``indicators`` set, which usually represent rows without data."""
    has_indicator = (
        "exists(indicators, place -> place >= 0)"
        if "indicators" in points.columns
        else "false"
    )
    return points.where(f"{has_indicator} OR NOT {IS_ZERO_VECTOR}")


def feature_variances(points: DataFrame) -> DataFrame:
    """Compute the population ``variance`` along each ``axis``. It is exactly 0 for a constant feature."""
    values = points.selectExpr("posexplode(features) AS (axis, value)")
    return aggregate(
        values, ["axis"], variance="IF(min(value) = max(value), 0D, var_pop(value))"
    )


def standardize(points: DataFrame) -> DataFrame:
    """Divide each feature by its population standard deviation. A constant feature becomes 0."""
    stddevs = np.sqrt(
        [variance for _, variance in sorted(feature_variances(points).collect())]
    )
    scaled_expr = f"zip_with(features, {sql.double_array(stddevs)}, (value, unit) -> IF(unit > 0, value / unit, 0D))"
    return points.selectExpr(
        *(
            f"{scaled_expr} AS features" if name == "features" else name
            for name in points.columns
        )
    )


def feature_distance_contributions(
    points: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Return each encoded feature's ``position``, ``feature_name``, ``variance`` and ``share`` of squared distances.

    A feature's squared differences over all row pairs sum to 2n^2 times its variance, so no self-join is needed.
    Points with an infinite feature contribute their categorical levels but are excluded from the variances.
    """
    flagged = materialize_with_stats(
        points.selectExpr("*", f"{cells.all_finite('features')} AS usable"),
        n_usable="count_if(usable)",
    )
    numeric_variances = feature_variances(flagged.rows.where("usable")).selectExpr(
        "axis AS position", "variance"
    )
    numeric_names = points.sparkSession.sql(
        f"SELECT posexplode({sql.string_array(numeric)}) AS (position, feature_name)"
    )
    labels = flagged.rows.selectExpr("usable", "posexplode(labels) AS (axis, level)")
    frequency_expr = f"count_if(usable) / {max(flagged.metrics['n_usable'], 1)}"
    levels = number_rows(
        aggregate(labels, ["axis", "level"], frequency=frequency_expr),
        ["axis", "level"],
        "place",
    )
    indicators = levels.selectExpr(
        f"int({len(numeric)} + place) AS position",
        f"concat({sql.string_array(categorical)}[axis], '_', level) AS feature_name",
        "frequency * (1 - frequency) AS variance",
    )
    features = materialize_with_stats(
        numeric_names.join(numeric_variances, "position", "left")
        .fillna(0)
        .unionByName(indicators),
        total="sum(variance)",
    )
    total_variance = features.metrics["total"]
    return features.rows.selectExpr(
        "*",
        (
            f"variance / {sql.double(total_variance)} AS share"
            if total_variance
            else "0D AS share"
        ),
    )
