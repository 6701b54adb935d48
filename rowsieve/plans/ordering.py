"""Row numbers and order statistics that avoid sorting an entire table or large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.plans import limits
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.storage import materialize, materialize_with_stats

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
_QUANTILE_ERROR = 1e-4


def with_position(materialized: DataFrame, name: str) -> DataFrame:
    """Add a 0-based row index to a checkpointed DataFrame in stored order, collecting only one count per partition."""
    sizes = dict(materialized.groupBy(F.spark_partition_id()).count().collect())
    starts = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    partition_offsets = sql.array((f"{start}L" for start in starts), "BIGINT")
    row_offset = f"monotonically_increasing_id() & {(1 << _ROW_OFFSET_BITS) - 1}"
    return materialized.selectExpr(
        "*",
        f"{partition_offsets}[spark_partition_id()] + ({row_offset}) AS {sql.quote(name)}",
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    *,
    per: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add a 0-based row number in ascending ``order_by`` order, within each ``per`` group or across the whole table.

    Uses a window function if ``largest_group`` is given and fits in one task. Otherwise the table is range partitioned,
    which can split any group, and the row number is the global position minus that of the group's first row.
    """
    keys = [sql.quote(column) for column in (*per, *order_by)]
    if (
        per
        and largest_group is not None
        and largest_group <= limits.max_task_rows(df.sparkSession)
    ):
        window = f"PARTITION BY {', '.join(keys[: len(per)])} ORDER BY {', '.join(keys[len(per) :])}"
        return df.selectExpr(
            "*", f"row_number() OVER ({window}) - 1L AS {sql.quote(name)}"
        )
    ordered = materialize(df.orderBy(*keys))
    if not per:
        return with_position(ordered, name)
    indexed = with_position(ordered, "_position")
    group_starts = indexed.groupBy(*per).agg(F.expr("min(_position) AS _start"))
    joined = join_lookup(indexed, group_starts, list(per), unique="_position")
    return joined.selectExpr(
        *map(sql.quote, df.columns), f"_position - _start AS {sql.quote(name)}"
    )


def get_values_at_positions(
    df: DataFrame, column: str, positions: Sequence[int]
) -> list:
    """Return the exact values of ``column`` at the given 0-based positions in ascending sort order."""
    numbered = number_rows(df.select(column), [column], "_place")
    values_by_position = dict(
        numbered.where(f"_place IN ({', '.join(map(str, positions))})")
        .select("_place", column)
        .collect()
    )
    return [values_by_position[position] for position in positions]


def top_n_by_score(
    scores: DataFrame, score_column: str, n: int, n_rows: int
) -> DataFrame:
    """Return the top ``n`` of ``n_rows`` rows by descending score, then ascending ``id``. Scales to any ``n``."""
    if _fits_single_task(scores, n):
        return scores.orderBy(F.desc(score_column), "id").limit(n)
    materialized = materialize(scores)
    return materialized.where(is_top_n_expr(materialized, score_column, n, n_rows))


def is_top_n_expr(scores: DataFrame, score_column: str, n: int, n_rows: int) -> str:
    """Build a SQL predicate that matches exactly the rows returned by ``top_n_by_score``.

    For a large ``n``, approximate quantiles bound the cutoff score, and only the rows within those bounds are sorted.
    """
    scores = scores.select(score_column, "id")
    if not _fits_single_task(scores, n):
        quantile = 1 - n / n_rows
        margin = 2 * _QUANTILE_ERROR + 2 / n_rows
        low, high = scores.approxQuantile(
            score_column,
            [max(quantile - margin, 0.0), min(quantile + margin, 1.0)],
            _QUANTILE_ERROR,
        )
        is_above = f"{score_column} > {sql.double(high)}"
        candidates = materialize_with_stats(
            scores.where(f"{score_column} >= {sql.double(low)}"),
            n_above=f"count_if({is_above})",
        )
        scores = candidates.rows.where(f"NOT {is_above}")
        n = n - candidates.metrics["n_above"]
    if _fits_single_task(scores, n):
        cutoff_df = scores.orderBy(F.desc(score_column), "id").limit(n).offset(n - 1)
    else:
        numbered = number_rows(
            scores.selectExpr("*", f"-{score_column} AS _falling"),
            ["_falling", "id"],
            "_place",
        )
        cutoff_df = numbered.where(f"_place = {n - 1}")
    cutoff_score, cutoff_id = cutoff_df.collect()[0][:2]
    return f"({score_column} > {sql.double(cutoff_score)} OR ({score_column} = {sql.double(cutoff_score)} AND id <= {cutoff_id}L))"


def _fits_single_task(df: DataFrame, n: int) -> bool:
    return n <= limits.max_task_rows(df.sparkSession) // 4
