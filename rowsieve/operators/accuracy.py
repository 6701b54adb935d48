"""Evaluate outlier detectors against injected synthetic anomalies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.functions.distances import kth_distance
from rowsieve.operators.centers import Centers, assign_clusters, lloyd_iterations
from rowsieve.operators.dbscan import find_noise_from_graph
from rowsieve.operators.lof import multi_k_lof_from_graph
from rowsieve.operators.neighbors import knn_join
from rowsieve.operators.rows import RANKING_DECIMALS
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import materialize_with_stats

_TRIAL_KEYS = ["detector", "setting"]


def inject_anomalies(
    df: DataFrame, id_column: str, column: str, factor: float, interval: int
) -> DataFrame:
    """Multiply ``column`` by ``factor`` in rows 0, ``interval``, ... in id order, and flag them as ``planted``."""
    flagged_df = (
        number_rows(df, [id_column], "_place")
        .selectExpr("*", f"_place % {interval} = 0 AS planted")
        .drop("_place")
    )
    return flagged_df.withColumn(
        column, F.expr(f"{sql.quote(column)} * IF(planted, {sql.double(factor)}, 1)")
    )


def compute_detector_scores(
    index: PointIndex,
    centers: Centers,
    *,
    kdist_ks: Sequence[int],
    lof_ks: Sequence[int],
    kmeans_iterations: Sequence[int],
    radii: Sequence[int],
    min_samples: int = 3,
) -> DataFrame:
    """Return ``(detector, setting, id, score)`` for every point and setting, reusing a single k-NN search.

    k-means is initialised from ``centers``. DBSCAN scores noise points 1 and all other points 0.
    """
    n_neighbors = max([*lof_ks, min_samples - 1, 1])
    index.require_rows(max([*kdist_ks, n_neighbors]) + 1)
    select_exprs = [
        f"{sql.array(map(kth_distance, kdist_ks), 'DOUBLE')} AS kdists",
        *(
            f"slice({name}, 1, {n_neighbors}) AS {name}"
            for name in ("neighbor_ids", "sq_dists")
        ),
    ]
    graph = materialize_with_stats(
        knn_join(index, max([*kdist_ks, n_neighbors]), keep=select_exprs)
    )
    center_history = [
        centers,
        *lloyd_iterations(index.points, centers, max(kmeans_iterations, default=0)),
    ]

    def explode_scores(
        detector: str, df: DataFrame, settings: Sequence[int], scores_expr: str
    ) -> DataFrame:
        inline_expr = f"inline(arrays_zip({sql.array(map(str, settings), 'INT')}, {scores_expr})) AS (setting, score)"
        return df.selectExpr(f"'{detector}' AS detector", "id", inline_expr)

    score_dfs = [explode_scores("kdist", graph.rows, kdist_ks, "kdists")]
    if lof_ks:
        score_dfs.append(
            explode_scores("lof", multi_k_lof_from_graph(graph, lof_ks), lof_ks, "lofs")
        )
    for n in kmeans_iterations:
        score_dfs.append(
            explode_scores(
                "kmeans",
                assign_clusters(
                    index.points, center_history[min(n, len(center_history) - 1)]
                ),
                [n],
                "array(dist)",
            )
        )
    for eps in radii:
        noise_df = find_noise_from_graph(graph.rows, eps, min_samples).selectExpr(
            "id", "1D AS noise"
        )
        score_dfs.append(
            explode_scores(
                "dbscan",
                graph.rows.join(noise_df, "id", "left"),
                [eps],
                "array(coalesce(noise, 0D))",
            )
        )
    return reduce(lambda left, right: left.union(right), score_dfs).select(
        *_TRIAL_KEYS, "id", "score"
    )


def evaluate_detectors(scores: DataFrame, n_points: int, n_flagged: int) -> DataFrame:
    """Return ``n_planted``, ``n_found`` and ``auc`` per ``detector`` and ``setting``, each with ``n_points`` scores.

    An injected (``planted``) anomaly counts as found if it ranks in the top ``n_flagged``. ``auc`` is the probability
    that it scores higher than a normal point, with ties counting half. It is computed from the anomalies' rank sum
    (Mann-Whitney U), which avoids pairwise comparisons.
    """
    negated_df = scores.selectExpr(
        *_TRIAL_KEYS, "id", "planted", f"-round(score, {RANKING_DECIMALS}) AS falling"
    )
    ranked_df = number_rows(
        negated_df, ["falling", "id"], "place", per=_TRIAL_KEYS, largest_group=n_points
    )
    tie_groups = aggregate(
        ranked_df,
        [*_TRIAL_KEYS, "falling"],
        n_planted="count_if(planted)",
        n_found=f"count_if(planted AND place < {n_flagged})",
        mean_rank=f"{n_points} - (min(place) + max(place)) / 2",
    )
    totals = aggregate(
        tie_groups,
        _TRIAL_KEYS,
        n_planted="sum(n_planted)",
        n_found="sum(n_found)",
        ranks="sum(n_planted * mean_rank)",
    )
    auc_expr = f"try_divide(ranks - n_planted / 2 * (n_planted + 1), double(n_planted) * ({n_points} - n_planted))"
    return totals.selectExpr(*_TRIAL_KEYS, "n_planted", "n_found", f"{auc_expr} AS auc")
