"""Mix sources to target weights using systematic sampling.

Within a source, each document gets an interval of a cumulative sum, with a length equal to its expected number of
copies. The sum is shifted by one random offset, and a document is emitted once per integer in its interval, so its
expected count is rounded up or down. Documents are ordered by size, so rounding errors also cancel out in word counts.

No task ever holds a whole source. Documents are bucketed into cells of about the square root of their count: one window
sums within each cell, and another over the cell totals gives each cell's offset. Sums use decimals, so they are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.llm.frames import (
    column,
    unique_column_name,
    row_key,
    uniform,
    sanitize_text,
)
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.shaping import aggregate, evaluate_once
from rowsieve.plans.storage import materialize, materialize_with_stats

# Document sizes within a stratum differ by less than about 10%.
_STRATA_PER_DOUBLING = 8
_CELL_KEYS = ["source", "stratum", "cell"]
_CELL_NUMBER_EXPR = "pmod(draw, n_cells)"


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(
        column(source_column).cast("string").alias("source")
    ).distinct()
    numbered = number_rows(
        sources.withColumn("unnamed", F.isnull("source")),
        ["unnamed", "source"],
        "place",
    )
    return numbered.selectExpr(
        "source",
        f"{sql.double_array(weight_cycle)}[int(place % {len(weight_cycle)})] AS weight",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, size, source_size, target, copies)`` for every row. Sizes are word counts, split on ASCII whitespace.

    A total of ``budget`` times the corpus size is allocated to sources in proportion to ``weights``, a table of
    ``source`` and ``weight``. Each source's target is capped at ``max_repeats`` times its size, and the excess is
    redistributed to the other sources by weight.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Text that is null or
    has no words gets size 0 and no copies. Duplicate rows are sampled individually. Sampling is deterministic for the
    same rows and ``seed``.
    """
    sized = materialize(
        _with_size_and_stratum(
            docs, [column(id_column)], seed, source_column, id_column, text_column
        )
    )
    sampled = _with_copy_counts(sized, sized, weights, budget, max_repeats, seed)
    return sampled.select("doc.*", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per copy planned by ``plan_mix``, numbered from 1 in ``copy`` (``copy_2`` if that name is taken)."""
    sized = _with_size_and_stratum(
        docs, ["*"], seed, source_column, id_column, text_column
    )
    sampled = _with_copy_counts(
        sized, materialize(sized.drop("doc")), weights, budget, max_repeats, seed
    )
    return sampled.where("copies > 0").selectExpr(
        "doc.*", f"explode(sequence(1L, copies)) AS {unique_column_name(docs, 'copy')}"
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` column to a table of sources with ``source_size`` and ``weight``.

    Uses water-filling: each target is the weight times a common scale, capped at the source's limit. Each iteration
    redistributes the budget left by capped sources, which can only increase the scale, until no more reach their cap.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("budget and max_repeats cannot be negative")
    materialized = materialize_with_stats(
        sources, total="coalesce(sum(source_size), 0)"
    )
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_size, uncapped_weight = materialized.rows.select(
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        remaining_budget = budget * materialized.metrics["total"] - max_repeats * (
            capped_size or 0
        )
        if not uncapped_weight or remaining_budget / float(uncapped_weight) <= scale:
            return materialized.rows.withColumn("target", F.least(cap, weight * scale))
        scale = remaining_budget / float(uncapped_weight)


def _null_safe_source_key(column_name: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key, since joins treat null struct fields as equal."""
    return F.struct(column(column_name).cast("string").alias("name")).alias("source")


def _with_size_and_stratum(
    docs: DataFrame,
    passthrough_columns: list,
    seed: int,
    source_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    rows = docs.select(
        F.struct(*passthrough_columns).alias("doc"),
        _null_safe_source_key(source_column),
        row_key(id_column, text_column, seed).alias("draw"),
        sanitize_text(text_column).alias("text"),
    )
    sized = evaluate_once(rows, "size", r"bigint(regexp_count(text, '\\S+'))").drop(
        "text"
    )
    return sized.selectExpr(
        "*", f"int({_STRATA_PER_DOUBLING} * log2(size + 1)) AS stratum"
    )


def _with_copy_counts(
    rows: DataFrame,
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    """Add the sampled ``copies`` to ``rows``. All totals come from ``sizes``, a materialized table of the same rows."""
    strata = materialize_with_stats(
        aggregate(
            sizes,
            ["source", "stratum"],
            size="sum(size)",
            n_cells="ceil(sqrt(count(*)) / 4)",
        )
    )
    cell_counts = strata.drop("size")
    valid_weights = (
        weights.select(_null_safe_source_key("source"), F.col("weight").cast("double"))
        .dropna()
        .where("weight > 0")
    )
    sources = aggregate(strata.rows, ["source"], source_size="sum(size)")
    sources = sources.join(
        aggregate(valid_weights, ["source"], weight="max(weight)"), "source", "left"
    ).fillna({"weight": 0})
    sources = compute_source_targets(sources, budget, max_repeats).select(
        "source",
        "source_size",
        "target",
        F.expr(
            "CAST(coalesce(try_divide(target, source_size), 0) AS DECIMAL(18, 12)) AS rate"
        ),
        uniform(F.xxhash64(F.lit(seed), "source"))
        .cast("decimal(13, 12)")
        .alias("shift"),
    )

    def assign_cells(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, cell_counts, ["source", "stratum"], unique="draw"
        ).selectExpr("*", f"{_CELL_NUMBER_EXPR} AS cell")

    cells = aggregate(
        assign_cells(sizes), _CELL_KEYS, n_worded="count_if(size > 0)"
    ).join(sources, "source")
    preceding_count = (
        "sum(n_worded) OVER (PARTITION BY source ORDER BY stratum, cell) - n_worded"
    )
    cells = cells.selectExpr(
        *_CELL_KEYS,
        "source_size",
        "target",
        "rate",
        f"shift + rate * CAST({preceding_count} AS DECIMAL(15, 0)) AS cell_start",
    )
    intervals = (
        assign_cells(rows)
        .join(materialize(cells), _CELL_KEYS)
        .selectExpr("*", "IF(size > 0, rate, 0.0) AS expected")
    )
    window_spec = f"PARTITION BY {', '.join(_CELL_KEYS)} ORDER BY size, draw ROWS UNBOUNDED PRECEDING"
    intervals = intervals.selectExpr(
        "*", f"cell_start + sum(expected) OVER ({window_spec}) AS reached"
    )
    return intervals.selectExpr(
        "*", "bigint(floor(reached) - floor(reached - expected)) AS copies"
    )
