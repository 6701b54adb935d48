"""Pairwise distances between arbitrary rows: full distance matrices and the distribution of distances."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.functions.distances import euclidean, squared_euclidean
from rowsieve.plans import limits
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.ordering import with_position
from rowsieve.plans.shaping import aggregate, evaluate_once
from rowsieve.plans.storage import materialize_with_stats

# At this sample size, the probability that any estimate is off by one percentile rank is below 1 in 10^8.
SAMPLED_PAIRS = 100_000


def compute_distance_matrices(points: DataFrame) -> DataFrame:
    """Compute each group's distance matrix as ``(group_key, id, other_id, sq_dist, dist)``, including self-pairs.

    This is for users who need the matrix itself; no detector depends on it. A group of m rows produces m^2 rows, so a
    large group's matrix is split into square tiles that are computed by separate tasks.
    """
    spark = points.sparkSession
    tile_size = math.isqrt(limits.max_task_rows(spark))
    group_sizes = aggregate(points, ["group_key"], size="count(*)").selectExpr(
        "*", f"ceil(size / {tile_size}) AS n_bands"
    )
    groups = materialize_with_stats(
        group_sizes, n_pairs="coalesce(sum(double(size) * size), 0)"
    )
    banded = join_lookup(points, groups, ["group_key"], unique="id").selectExpr(
        "group_key",
        "id",
        "features",
        "pmod(xxhash64(id), n_bands) AS own",
        "explode(sequence(0L, n_bands - 1)) AS any",
    )
    tile_keys = ["group_key", "row_band", "column_band"]
    n_partitions = limits.shuffle_partitions(spark, int(groups.metrics["n_pairs"]))
    left = banded.toDF(
        "group_key", "id", "features", "row_band", "column_band"
    ).repartition(n_partitions, *tile_keys)
    right = banded.toDF(
        "group_key", "other_id", "other", "column_band", "row_band"
    ).repartition(n_partitions, *tile_keys)
    entries = evaluate_once(
        left.join(right.hint("merge"), tile_keys),
        "sq_dist",
        squared_euclidean("features", "other"),
    )
    return entries.selectExpr(
        "group_key", "id", "other_id", "sq_dist", "sqrt(sq_dist) AS dist"
    )


def estimate_distance_percentiles(
    points: DataFrame, percents: Sequence[int] = range(1, 100), seed: int = 0
) -> DataFrame:
    """Estimate percentiles ``(percent, dist)`` of the distances between all ordered pairs, including self-pairs.

    Samples a fixed number of pairs, drawing both endpoints independently, so the error does not depend on table size.
    """
    stored = materialize_with_stats(points.select("features"))
    endpoints = points.sparkSession.range(2 * SAMPLED_PAIRS).selectExpr(
        "id DIV 2 AS pair",
        f"pmod(xxhash64({int(seed)}L, id), {max(stored.n_rows, 1)}) AS position",
    )
    sampled = with_position(stored.rows, "position").join(
        F.broadcast(endpoints), "position"
    )
    pairs = aggregate(sampled, ["pair"], ends="collect_list(features)")
    quantiles = sql.double_array(percent / 100 for percent in percents)
    estimates = pairs.selectExpr(
        f"percentile_approx({euclidean('ends[0]', 'ends[1]')}, {quantiles}) AS dists"
    )
    return estimates.selectExpr("posexplode(dists) AS (place, dist)").selectExpr(
        f"{sql.array(map(str, percents), 'INT')}[place] AS percent", "dist"
    )
