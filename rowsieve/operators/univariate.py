"""One-dimensional k-distance outliers, where a value's nearest neighbours are adjacent to it in sort order."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.rows import top_outliers
from rowsieve.plans import limits
from rowsieve.plans.ordering import with_position
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import Stored, materialize, materialize_with_stats


def find_univariate_outliers(
    values: DataFrame, group_by: Sequence[str], k: int = 5, n: int = 10
) -> DataFrame:
    """Return up to ``n`` rows ``(id, value)`` per group with the largest positive ``kdist``, with ``outlier_rank``.

    Groups with ``k`` or fewer values produce no rows.
    """
    outlier_dfs = (
        top_outliers(scores, "kdist", n, per=group_by)
        for scores in _score_by_group_size(materialize_with_stats(values), group_by, k)
    )
    return reduce(lambda left, right: left.union(right), outlier_dfs)


def _score_by_group_size(
    values: Stored, group_by: Sequence[str], k: int
) -> list[DataFrame]:
    """Score the groups that fit in one task with a single shuffle, and score any larger groups separately."""
    spark = values.rows.sparkSession
    run_length = max(limits.max_task_rows(spark), k)
    large_group_sizes = aggregate(values.rows, group_by, size="count(*)").where(
        f"size > {run_length}"
    )
    large_groups = materialize_with_stats(
        large_group_sizes, n_values="coalesce(sum(size), 0)"
    )
    # Safe to broadcast: there is at most one key per full task of rows.
    large_keys = F.broadcast(
        large_groups.rows.select(F.struct(*group_by).alias("_key"))
    )
    n_large_rows = large_groups.metrics["n_values"]
    small_df, large_df = (
        values.rows.join(large_keys, F.struct(*group_by) == large_keys["_key"], how)
        for how in ("anti", "semi")
    )
    partitioned = small_df.repartition(
        limits.sort_partitions(spark, values.n_rows - n_large_rows), *group_by
    )
    scores = [
        _positive_kdists(
            partitioned.selectExpr("*", "true AS is_own"), group_by, group_by, k
        )
    ]
    if n_large_rows:
        scores.append(
            _positive_kdists(
                _split_into_sorted_runs(
                    large_df, n_large_rows, group_by, k, run_length
                ),
                group_by,
                [*group_by, "run"],
                k,
            )
        )
    return scores


def _positive_kdists(
    runs: DataFrame, group_by: Sequence[str], run_keys: Sequence[str], k: int
) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(run_keys)} ORDER BY value, id)"
    lag_dists = [
        "0D",
        *(f"value - lag(value, {offset}) {window}" for offset in range(1, k + 1)),
    ]
    lead_dists = [
        "0D",
        *(f"lead(value, {offset}) {window} - value" for offset in range(1, k + 1)),
    ]
    distances = runs.selectExpr(
        "*",
        f"array({', '.join(lag_dists)}) AS below",
        f"array({', '.join(lead_dists)}) AS above",
    )
    # The k nearest neighbours are the i preceding values and the k - i following values, for some i.
    candidate_dists = (
        f"IF(below[{i}] + above[{k - i}] IS NULL, NULL, greatest(below[{i}], above[{k - i}]))"
        for i in range(k + 1)
    )
    scores = distances.where("is_own").selectExpr(
        *group_by, "id", "value", f"least({', '.join(candidate_dists)}) AS kdist"
    )
    return scores.where("kdist > 0")


def _split_into_sorted_runs(
    values: DataFrame, n_values: int, group_by: Sequence[str], k: int, run_length: int
) -> DataFrame:
    """Split groups that are too large for one task into sorted runs, each with ``k`` rows of overlap at both ends."""
    sort_keys = [*group_by, "value", "id"]
    n_partitions = limits.sort_partitions(values.sparkSession, n_values)
    numbered = with_position(
        materialize(
            values.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
                sort_keys
            )
        ),
        "place",
    )
    runs = numbered.selectExpr(
        "*",
        f"explode(sequence((place - {k}) DIV {run_length}, (place + {k}) DIV {run_length})) AS run",
    )
    return (
        runs.selectExpr("*", f"run = place DIV {run_length} AS is_own")
        .drop("place")
        .repartition(n_partitions, *group_by, "run")
    )
