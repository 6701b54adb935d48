"""Ensemble voting across the four outlier detectors."""

import math

from pyspark.sql import DataFrame

from rowsieve.functions.distances import kth_distance
from rowsieve.operators.centers import assign_clusters_from_table
from rowsieve.operators.dbscan import find_noise_from_graph
from rowsieve.operators.lof import lof_from_graph
from rowsieve.operators.neighbors import knn_join
from rowsieve.operators.rows import RANKING_DECIMALS
from rowsieve.plans.ordering import top_n_by_score
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import measure_table


def compute_detector_votes(
    points: DataFrame,
    centers: DataFrame,
    *,
    share: float = 0.01,
    kdist_k: int = 5,
    lof_k: int = 20,
    eps: float = 1000.0,
    min_samples: int = 3,
) -> DataFrame:
    """Return each flagged point with ``by_kdist``, ``by_center``, ``by_lof``, ``by_dbscan`` and the total ``votes``.

    Each of the three score-based detectors flags the top ``share`` of points, and DBSCAN flags its noise points.
    The three neighbor-based detectors reuse a single kNN graph.
    """
    index = PointIndex(points)
    index.require_rows(max(kdist_k, lof_k) + 1)
    graph = measure_table(
        knn_join(index, max(kdist_k, lof_k, min_samples - 1), stored=True)
    )
    scores = {
        "by_kdist": (graph.rows, kth_distance(kdist_k)),
        "by_center": (assign_clusters_from_table(index.points, centers), "dist"),
        "by_lof": (lof_from_graph(graph, lof_k), "lof"),
    }
    n_flagged = math.ceil(round(index.n_rows * share, 6))
    flags = find_noise_from_graph(graph.rows, eps, min_samples).selectExpr(
        "id", "'by_dbscan' AS flag"
    )
    for flag, (scored_df, score_expr) in scores.items():
        rounded_df = scored_df.selectExpr(
            "id", f"round({score_expr}, {RANKING_DECIMALS}) AS score"
        )
        flags = flags.union(
            top_n_by_score(rounded_df, "score", n_flagged, index.n_rows).selectExpr(
                "id", f"'{flag}'"
            )
        )
    flag_aggs = {flag: f"bool_or(flag = '{flag}')" for flag in (*scores, "by_dbscan")}
    return aggregate(flags, ["id"], **flag_aggs, votes="int(count(*))")
