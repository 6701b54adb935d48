"""Outlier detection by distance to the k-th nearest neighbour (Ramaswamy, Rastogi and Shim, SIGMOD 2000)."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.functions.distances import kth_distance
from rowsieve.kernels.block import FLOAT_TOLERANCE
from rowsieve.kernels.nearest import Exclusion
from rowsieve.operators.neighbors import with_kdistance_bounds, knn_join, knn_lookup
from rowsieve.operators.rows import top_outliers
from rowsieve.plans import limits
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.ordering import get_values_at_positions
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import aggregate, create_small_df, repartition_if_small
from rowsieve.plans.storage import materialize

# Number of candidates beyond the requested top n, taken by highest upper bound, to score exactly before pruning.
EXTRA_LEADERS = 1000


def kdistance_scores(points: DataFrame | PointIndex, ks: Sequence[int]) -> DataFrame:
    """Compute ``kdist_<k>`` for each point and k in one search. A score is null with fewer than k other points."""
    graph = knn_join(points, max(ks), with_ids=False)
    return graph.selectExpr("id", *(f"{kth_distance(k)} AS kdist_{k}" for k in ks))


def kdistance_outliers(
    points: DataFrame | PointIndex,
    k: int = 5,
    n: int = 10,
    *,
    include_self: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top ``n`` points by k-distance as ``id``, ``kdist``, ``neighbor_ids`` and ``outlier_rank``.

    With ``include_self``, a point counts as the first of its own ``k`` neighbours. If ``decimals`` is set, scores are
    ranked at that precision.
    """
    index = PointIndex.of(points)
    n_neighbors = k - include_self
    index.require_rows(n_neighbors + 1)
    graph = _find_top_n_candidates(
        index,
        index.points,
        n_neighbors,
        n,
        tolerance=0 if decimals is None else 10**-decimals,
    )
    neighbor_ids = "array_prepend(neighbor_ids, id)" if include_self else "neighbor_ids"
    scores = graph.selectExpr(
        "id", f"{kth_distance(n_neighbors)} AS kdist", f"{neighbor_ids} AS neighbor_ids"
    )
    return top_outliers(scores, "kdist", n, decimals=decimals)


def kdistance_outliers_per_group(
    points: DataFrame | PointIndex, k: int, n: int, decimals: int | None = None
) -> DataFrame:
    """Return the top ``n`` points by ``kdist`` in each group, skipping groups of ``k`` or fewer points."""
    graph = knn_join(points, k, with_ids=False).where(f"size(sq_dists) = {k}")
    scores = graph.selectExpr("group_key", "id", f"{kth_distance(k)} AS kdist")
    return top_outliers(scores, "kdist", n, per=["group_key"], decimals=decimals)


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by feature vector, keeping the lowest ``id`` and the row count as ``n_rows``."""
    return aggregate(points, ["features"], id="min(id)", n_rows="count(*)")


def distinct_kdistance_outliers(
    points: DataFrame | PointIndex, k: int = 200, n: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Rank distinct vectors by ``sq_kdist``, the k-th smallest squared distance to the rows that differ from them.

    Duplicates do not count as neighbours, so repeated outliers cannot mask each other. Returns the top ``n`` vectors,
    and the vectors that cannot be scored because fewer than ``k`` rows differ from them.
    """
    index = PointIndex.of(points)
    distinct_points = materialize(
        repartition_if_small(deduplicate_points(index.points), "id")
    )
    is_scorable = f"{index.n_rows} - n_rows >= {k}"
    graph = _find_top_n_candidates(
        index, distinct_points.where(is_scorable), k, n, exclude="copies"
    )
    scores = graph.selectExpr("id", "n_rows", f"sq_dists[{k - 1}] AS sq_kdist")
    return top_outliers(scores, "sq_kdist", n), distinct_points.where(
        f"NOT ({is_scorable})"
    )


def find_nearest_distinct(points: DataFrame) -> DataFrame:
    """Find each point's nearest non-duplicate (``other_id``, ``sq_dist``) and count its own copies (``n_rows``)."""
    points = materialize(points)
    graph = knn_join(
        repartition_if_small(deduplicate_points(points), "id"),
        1,
        carry=["features", "n_rows"],
    )
    nearest = graph.selectExpr(
        "features",
        "get(neighbor_ids, 0) AS other_id",
        "get(sq_dists, 0) AS sq_dist",
        "n_rows",
    )
    return join_lookup(points, nearest, ["features"], unique="id").select(
        "id", "other_id", "sq_dist", "n_rows"
    )


def iterative_kdistance_outliers(
    points: DataFrame | PointIndex, k: int = 5, n: int = 10, passes: int = 5
) -> DataFrame:
    """Repeatedly remove the top ``n`` outliers and rescore, returning ``id``, ``pass_no``, ``outlier_rank``, ``kdist``.

    The search runs only once, fetching enough neighbours that ``k`` remain in every pass.
    """
    index = PointIndex.of(points)
    graph = materialize(
        _find_top_n_candidates(
            index, index.points, k, n * passes, depth=k + n * (passes - 1)
        )
    )
    removed = []
    for pass_no in range(1, passes + 1):
        if index.n_rows - len(removed) <= k:
            break
        removed_ids = sql.array((f"{row[0]}L" for row in removed), "BIGINT")
        remaining_sq_dists = f"filter(sq_dists, (sq_dist, place) -> NOT array_contains({removed_ids}, neighbor_ids[place]))"
        remaining_points = graph.where(f"NOT array_contains({removed_ids}, id)")
        scores = remaining_points.selectExpr(
            "id", f"{kth_distance(k, remaining_sq_dists)} AS kdist"
        )
        top_rows = scores.orderBy(F.desc("kdist"), "id").take(n)
        removed += [
            (row.id, pass_no, rank, row.kdist)
            for rank, row in enumerate(top_rows, start=1)
        ]
    return create_small_df(
        index.spark, removed, "id bigint, pass_no int, outlier_rank int, kdist double"
    )


def kdistance_percentile(points: DataFrame | PointIndex, k: int, percent: int) -> float:
    """Return the smallest k-distance that at least ``percent`` percent of the points do not exceed."""
    index = PointIndex.of(points)
    index.require_rows(k + 1)
    scores = materialize(
        knn_join(index, k, with_ids=False).selectExpr(f"{kth_distance(k)} AS kdist")
    )
    return get_values_at_positions(
        scores, "kdist", [_percentile_index(percent, index.n_rows)]
    )[0]


def kdistance_curve(points: DataFrame | PointIndex, k: int) -> DataFrame:
    """Return the exact ``kdist`` percentile and cumulative point count ``n_within`` for ``percent`` from 1 to 100."""
    index = PointIndex.of(points)
    curve = []
    if index.n_rows > k:
        scores = materialize(
            knn_join(index, k, with_ids=False).selectExpr(f"{kth_distance(k)} AS kdist")
        )
        percentiles = get_values_at_positions(
            scores,
            "kdist",
            [_percentile_index(percent, index.n_rows) for percent in range(1, 101)],
        )
        bucket_expr = (
            f"size(filter({sql.double_array(percentiles)}, step -> step < kdist))"
        )
        bucket_counts = dict(aggregate(scores, [bucket_expr], n="count(*)").collect())
        n_within = accumulate(bucket_counts.get(bucket, 0) for bucket in range(100))
        curve = list(zip(range(1, 101), percentiles, n_within))
    return create_small_df(
        index.spark, curve, "percent int, kdist double, n_within bigint"
    )


def _percentile_index(percent: int, n_rows: int) -> int:
    return -(-percent * n_rows // 100) - 1


def _find_top_n_candidates(
    index: PointIndex,
    queries: DataFrame,
    k: int,
    n: int,
    *,
    depth: int | None = None,
    exclude: Exclusion = "self",
    tolerance: float = 0.0,
) -> DataFrame:
    """Return exact lists of ``depth`` neighbours for a superset of the top ``n`` queries by k-distance.

    On a large table, each query first gets a cheap upper bound. Scoring the queries with the highest bounds exactly
    gives a lower bound for the top ``n``, and queries whose upper bound is below that threshold are pruned.
    """
    depth = depth or k
    carry = [name for name in queries.columns if name not in ("features", "labels")]

    def search(candidates: DataFrame, *extra_columns: str) -> DataFrame:
        return knn_lookup(
            candidates, index, depth, exclude=exclude, carry=[*carry, *extra_columns]
        )

    if index.is_broadcast:
        return search(queries)
    bounds = materialize(with_kdistance_bounds(queries, index, depth, exclude))
    n_candidates = n + EXTRA_LEADERS
    top_candidates = (
        bounds.orderBy(F.desc("reach"), "id")
        .limit(n_candidates)
        .selectExpr("*", "reach AS bound")
    )
    # Repartition because limit() leaves a single partition, and each candidate may need to search every cell.
    n_partitions = limits.shuffle_partitions(
        index.spark, n_candidates * index.partitioner.n_cells
    )
    candidate_graph = materialize(
        search(top_candidates.repartition(n_partitions, "id"), "bound")
    )
    exact_scores = candidate_graph.selectExpr(
        f"coalesce({kth_distance(k)}, 0D) AS kdist", "bound"
    ).collect()
    if len(exact_scores) < n_candidates:
        return candidate_graph
    sq_threshold = (
        max(sorted(row.kdist for row in exact_scores)[-n] - tolerance, 0)
        * (1 - FLOAT_TOLERANCE)
    ) ** 2
    if min(row.bound for row in exact_scores) < sq_threshold:
        return candidate_graph
    return search(bounds.where(f"reach >= {sql.double(sq_threshold)}"))
