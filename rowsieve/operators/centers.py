"""Cluster assignment, cost computation and Lloyd's algorithm for a given set of centres."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rowsieve.errors import TooFewRowsError, TooLargeError
from rowsieve.functions import sql
from rowsieve.functions.distances import (
    mean_vector,
    squared_distances,
    unrolled_squared_distance,
    vector_array,
)
from rowsieve.functions.sampling import is_sampled
from rowsieve.operators.neighbors import knn_lookup
from rowsieve.plans.ordering import is_top_n_expr
from rowsieve.plans.shaping import aggregate, evaluate_once, create_small_df
from rowsieve.plans.storage import Stored, materialize, materialize_with_stats

# Maximum number of centres to inline as literals in the query plan. Larger tables use a k-NN join.
MAX_CENTERS = 10_000
# Above this many coordinates across all centres, the unrolled code is too large for the JVM to compile.
MAX_UNROLLED_TERMS = 256
# Approximate sample size for estimating the outlier cutoff in trimmed k-means. A bad estimate only costs an extra scan.
GUESS_SAMPLE_ROWS = 100_000


@dataclass(frozen=True)
class Centers:
    """A small set of cluster centres, sorted by ascending id."""

    ids: list[int]
    vectors: list[list[float]]

    @classmethod
    def collect(cls, points: DataFrame) -> "Centers":
        """Collect a small DataFrame of points to the driver for use as centres."""
        rows = sorted(points.select("id", "features").take(MAX_CENTERS + 1))
        if not rows:
            raise TooFewRowsError("at least one complete centre is needed")
        if len(rows) > MAX_CENTERS:
            raise TooLargeError(
                f"a model to fit further or to apply to a stream holds up to {MAX_CENTERS} centres"
            )
        return cls([row.id for row in rows], [row.features for row in rows])

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame of points."""
        return create_small_df(
            spark,
            list(zip(self.ids, self.vectors)),
            "id bigint, features array<double>",
        )

    def moved(self, vectors: dict[int, list[float]]) -> "Centers":
        """Return a copy with the vectors of the given ids replaced."""
        return replace(
            self,
            vectors=[
                vectors.get(id_, vector) for id_, vector in zip(self.ids, self.vectors)
            ],
        )


def assign_clusters(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest centre's id as ``cluster``, along with ``sq_dist`` and ``dist``. Ties go to the lowest id."""
    ids_expr = sql.array((f"{id_}L" for id_ in centers.ids), "BIGINT")
    return _with_sq_dists(points, centers).selectExpr(
        *map(sql.quote, points.columns),
        f"element_at({ids_expr}, int(array_position(_sq_dists, array_min(_sq_dists)))) AS cluster",
        "array_min(_sq_dists) AS sq_dist",
        "sqrt(array_min(_sq_dists)) AS dist",
    )


def assign_clusters_from_table(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Like ``assign_clusters``, but takes a DataFrame with any number of centres."""
    if centers.limit(MAX_CENTERS + 1).count() <= MAX_CENTERS:
        return assign_clusters(points, Centers.collect(centers))
    return knn_lookup(points, centers, 1, carry=points.columns).selectExpr(
        *map(sql.quote, points.columns),
        "get(neighbor_ids, 0) AS cluster",
        "get(sq_dists, 0) AS sq_dist",
        "sqrt(get(sq_dists, 0)) AS dist",
    )


def compute_cluster_costs(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``center``, ``n_points``, ``sum_dist``, ``sum_sq_dist`` and ``max_dist`` per ``cluster``, even if empty."""
    agg_exprs = {
        "n_points": "count(*)",
        "sum_dist": "sum(dist)",
        "sum_sq_dist": "sum(sq_dist)",
    }
    costs_df = aggregate(
        assign_clusters_from_table(points, centers),
        ["cluster"],
        **agg_exprs,
        max_dist="max(dist)",
    )
    clusters_df = centers.selectExpr("id AS cluster", "features AS center")
    return clusters_df.join(costs_df, "cluster", "left").fillna(0, list(agg_exprs))


def update_centers_incrementally(
    centers: Centers, sizes: list[int], points: DataFrame
) -> tuple[Centers, list[int]]:
    """Permanently assign new points to their nearest centres, and update each running mean and count (``sizes``)."""
    batch_stats = _cluster_means(centers, assign_clusters(points, centers))
    new_sizes = []
    updates = {}
    for id_, vector, n_old in zip(centers.ids, centers.vectors, sizes):
        n_new, mean = batch_stats.get(id_, (0, vector))
        new_sizes.append(n_old + n_new)
        if n_new:
            updates[id_] = [
                (old * n_old + new * n_new) / (n_old + n_new)
                for old, new in zip(vector, mean)
            ]
    return centers.moved(updates), new_sizes


def lloyd_iterations(
    points: DataFrame, centers: Centers, max_iter: int = 10
) -> Iterator[Centers]:
    """Yield the centres after each Lloyd iteration, stopping at convergence. Empty clusters keep their centre."""
    for _ in range(max_iter):
        previous = centers
        centers = _recompute_centers(centers, assign_clusters(points, centers))
        if centers == previous:
            return
        yield centers


def trimmed_outliers(
    points: DataFrame, centers: Centers, share: float = 0.01, max_iter: int = 10
) -> DataFrame:
    """Return the ``share`` of points farthest from the trimmed k-means centres (Chawla and Gionis, SDM 2013).

    Each iteration excludes the farthest points from the update, so outliers cannot bias the centres. An iteration
    scans the points once, aggregating clear inliers and keeping outlier candidates as single rows for exact ranking.
    """
    n_rows = points.count()
    n_outliers = math.ceil(round(n_rows * share, 6))
    if n_outliers == 0:
        return assign_clusters(points, centers).limit(0)
    sample_df = materialize(
        points.where(is_sampled(["id"], min(GUESS_SAMPLE_ROWS / n_rows, 1), seed=0))
    )
    mean_expr = sql.array(
        (f"sum(get(sums, {axis})) / sum(n)" for axis in range(len(centers.vectors[0]))),
        "DOUBLE",
    )
    for iteration in range(max_iter + 1):
        estimated_threshold = assign_clusters(sample_df, centers).approxQuantile(
            "sq_dist", [max(0.999 - 1.5 * share, 0.0)], 1e-4
        )
        for threshold in (*estimated_threshold, 0.0):
            summary = _aggregate_below_threshold(points, centers, threshold)
            if summary.metrics["n_apart"] >= n_outliers:
                break
        candidates_df = summary.rows.where("id IS NOT NULL")
        is_outlier = is_top_n_expr(
            candidates_df, "sq_dist", n_outliers, summary.metrics["n_apart"]
        )
        means_df = aggregate(
            summary.rows.where(f"NOT {is_outlier}"), ["cluster"], mean=mean_expr
        )
        if (
            iteration == max_iter
            or (new_centers := centers.moved(dict(means_df.collect()))) == centers
        ):
            break
        centers = new_centers
    return assign_clusters(points, centers).where(is_outlier)


def _aggregate_below_threshold(
    points: DataFrame, centers: Centers, threshold: float
) -> Stored:
    """Aggregate points with ``sq_dist < threshold`` per ``cluster`` into a count ``n``, ``sums`` and max ``sq_dist``.

    Every other point gets its own row with the same schema and a non-null ``id``.
    """
    group_keys = ["cluster", f"IF(sq_dist >= {sql.double(threshold)}, id, NULL) AS id"]
    sums_expr = sql.array(
        (f"sum(get(features, {axis}))" for axis in range(len(centers.vectors[0]))),
        "DOUBLE",
    )
    summary_df = aggregate(
        assign_clusters(points, centers),
        group_keys,
        n="count(*)",
        sums=sums_expr,
        sq_dist="max(sq_dist)",
    )
    return materialize_with_stats(summary_df, n_apart="count(id)")


def _with_sq_dists(points: DataFrame, centers: Centers) -> DataFrame:
    if not 0 < sum(map(len, centers.vectors)) <= MAX_UNROLLED_TERMS:
        return evaluate_once(
            points,
            "_sq_dists",
            squared_distances("features", vector_array(centers.vectors)),
        )
    # Make the coordinates non-nullable to avoid a null check in every term.
    coord_columns = [f"_x{axis}" for axis in range(len(centers.vectors[0]))]
    coord_exprs = (
        f"coalesce(get(features, {axis}), 0D) AS {name}"
        for axis, name in enumerate(coord_columns)
    )
    sq_dist_exprs = (
        unrolled_squared_distance(coord_columns, vector) for vector in centers.vectors
    )
    return evaluate_once(
        points.selectExpr("*", *coord_exprs),
        "_sq_dists",
        sql.array(sq_dist_exprs, "DOUBLE"),
    )


def _cluster_means(
    centers: Centers, assigned_df: DataFrame
) -> dict[int, tuple[int, list[float]]]:
    """Return the point count and mean vector of each non-empty cluster."""
    means_df = aggregate(
        assigned_df,
        ["cluster"],
        n="count(*)",
        mean=mean_vector("features", len(centers.vectors[0])),
    )
    return {row.cluster: (row.n, row.mean) for row in means_df.collect()}


def _recompute_centers(centers: Centers, assigned_df: DataFrame) -> Centers:
    return centers.moved(
        {
            cluster: mean
            for cluster, (_, mean) in _cluster_means(centers, assigned_df).items()
        }
    )
