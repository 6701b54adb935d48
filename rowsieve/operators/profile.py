"""Column profiles, computed for all columns at once from a long-format table with one row per cell.

The same operators work on a single table and on thousands of files with different schemas. The number of Spark jobs
does not depend on the number of columns, and counts are pre-aggregated within each partition before any shuffle.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.functions.cells import (
    is_blank,
    is_finite,
    is_long,
    is_missing,
    is_na,
    is_non_number,
    is_number,
    number,
)
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.shaping import aggregate, evaluate_once
from rowsieve.plans.storage import materialize

# A column is sparse above this ratio of missing cells, and free text above this many distinct non-numeric values.
MAX_MISSING_RATIO = 0.1
MAX_CATEGORIES = 10

# Sentinel values that exports use for missing data. Words are listed trimmed and lowercased.
PLACEHOLDER_WORDS = ("", '""', "-", "?", "n/a", "na", "nan", "none", "null", "unknown")
PLACEHOLDER_NUMBERS = (0, -1, -999, 9999)


@dataclass(frozen=True)
class Cells:
    """A long-format table with one row per ``cell``, where the ``keys`` columns identify the source column."""

    rows: DataFrame
    keys: list[str]

    @classmethod
    def of_table(
        cls, df: DataFrame, columns: Sequence[str], *extra_exprs: str
    ) -> "Cells":
        """Unpivot string columns into cells keyed by a 1-based ``col_no``, also selecting the SQL ``extra_exprs``."""
        exploded = df.selectExpr(
            *extra_exprs, f"posexplode({sql.cell_array(columns)}) AS (col_no, cell)"
        )
        return cls(exploded.withColumn("col_no", F.expr("col_no + 1")), ["col_no"])


def is_sparse_expr(max_missing: float = MAX_MISSING_RATIO) -> str:
    """Build a SQL predicate for ``n_missing > n_rows * max_missing``, using exact decimal arithmetic."""
    return f"(n_missing > n_rows * {Decimal(str(max_missing)):f}BD)"


def column_class_expr(
    max_missing: float = MAX_MISSING_RATIO, max_categories: int = MAX_CATEGORIES
) -> str:
    """Build a SQL expression that classifies a column by ``n_rows``, ``n_missing`` and distinct ``n_non_numbers``."""
    return f"""CASE WHEN {is_sparse_expr(max_missing)} THEN 'sparse'
                    WHEN n_non_numbers = 0 THEN 'numeric'
                    WHEN n_non_numbers <= {max_categories} THEN 'categorical'
                    ELSE 'text' END"""


def profile_nulls(cells: Cells) -> DataFrame:
    """Return ``n_rows``, ``n_blank``, ``n_missing``, ``n_na`` and ``missing_ratio`` for each column."""
    return aggregate(
        cells.rows,
        cells.keys,
        n_rows="count(*)",
        n_blank=f"count_if({is_blank('cell')})",
        n_missing=f"count_if({is_missing('cell')})",
        n_na=f"count_if({is_na('cell')})",
    ).selectExpr("*", "n_missing / n_rows AS missing_ratio")


def value_counts(cells: Cells) -> DataFrame:
    """Return ``n_rows`` and an ``is_number`` flag per column and distinct ``cell_text``, treating null as empty."""
    counts = aggregate(
        cells.rows, [*cells.keys, "coalesce(cell, '') AS cell_text"], n_rows="count(*)"
    )
    return counts.selectExpr("*", f"{is_number('cell_text')} AS is_number")


def cardinality(cells: Cells) -> DataFrame:
    """Return each column's ``n_distinct`` and ``kind`` (constant, binary or many). All NA tokens count as one value."""
    distinct_values = cells.rows.selectExpr(
        *cells.keys, f"IF({is_na('cell')}, '', cell) AS value"
    ).distinct()
    kind_expr = (
        "CASE n_distinct WHEN 1 THEN 'constant' WHEN 2 THEN 'binary' ELSE 'many' END"
    )
    return aggregate(distinct_values, cells.keys, n_distinct="count(*)").selectExpr(
        "*", f"{kind_expr} AS kind"
    )


def approx_cardinality(cells: Cells) -> DataFrame:
    """Return each column's non-empty count ``n_values`` and their ``approx_distinct`` count, accurate to about 1%.

    Only one HyperLogLog sketch per column and partition is shuffled. Sketches of low-cardinality columns stay small.
    """
    estimate_expr = "hll_sketch_estimate(hll_sketch_agg(nullif(cell, ''), 14))"
    return aggregate(
        cells.rows,
        cells.keys,
        n_values="count_if(cell != '')",
        approx_distinct=estimate_expr,
    )


def classify(
    cells: Cells,
    max_missing: float = MAX_MISSING_RATIO,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Return each column's ``n_rows``, ``n_missing``, exact distinct count ``n_non_numbers`` and ``column_class``."""
    text_counts = aggregate(
        cells.rows,
        [*cells.keys, f"IF({is_non_number('cell')}, cell, NULL) AS text"],
        n_rows="count(*)",
        n_missing=f"count_if({is_missing('cell')})",
    )
    counts = aggregate(
        text_counts,
        cells.keys,
        n_rows="sum(n_rows)",
        n_missing="sum(n_missing)",
        n_non_numbers="count(text)",
    )
    return counts.selectExpr(
        "*", f"{column_class_expr(max_missing, max_categories)} AS column_class"
    )


def classify_columns_with_sketch(
    cells: Cells,
    max_missing: float = MAX_MISSING_RATIO,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Return each column's ``column_class`` without shuffling cell values. Suited to a few columns with many rows.

    A theta sketch is exact until it reaches capacity, which is set well above ``max_categories``.
    """
    lg_nom_entries = max(6, max_categories.bit_length() + 2)
    distinct_expr = f"theta_sketch_estimate(theta_sketch_agg(IF({is_non_number('cell')}, cell, NULL), {lg_nom_entries}))"
    missing_expr = f"count_if({is_missing('cell')})"
    counts = aggregate(
        cells.rows,
        cells.keys,
        n_rows="count(*)",
        n_missing=missing_expr,
        n_non_numbers=distinct_expr,
    )
    return counts.selectExpr(
        *cells.keys, f"{column_class_expr(max_missing, max_categories)} AS column_class"
    )


def classify_from_sample(
    cells: Cells,
    max_missing: float = MAX_MISSING_RATIO,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Classify columns like ``classify``, but parse only cells whose ``sampled`` flag is true. Adds ``n_sampled``."""
    text_counts = aggregate(
        cells.rows,
        [*cells.keys, f"IF(sampled AND {is_non_number('cell')}, cell, NULL) AS text"],
        n_rows="count(*)",
        n_missing=f"count_if({is_missing('cell')})",
        n_sampled="count_if(sampled)",
    )
    sum_exprs = {name: f"sum({name})" for name in ("n_rows", "n_missing", "n_sampled")}
    counts = aggregate(
        text_counts, cells.keys, **sum_exprs, n_non_numbers="count(text)"
    )
    return counts.selectExpr(
        "*", f"{column_class_expr(max_missing, max_categories)} AS column_class"
    )


def infer_types(cells: Cells) -> DataFrame:
    """Return each column's ``n_na``, ``n_values`` and the narrowest type (long, double or string) that fits all values.

    A column with no values defaults to double.
    """
    type_rank = f"""CASE WHEN {is_na("cell")} THEN NULL
                     WHEN {is_long("cell")} THEN 1
                     WHEN {is_number("cell")} THEN 2
                     ELSE 3 END"""
    return aggregate(
        cells.rows.selectExpr(*cells.keys, f"{type_rank} AS width"),
        cells.keys,
        n_na="count(*) - count(width)",
        n_values="count(width)",
        inferred_type="elt(coalesce(max(width), 2), 'long', 'double', 'string')",
    )


def find_non_numeric_values(
    cells: Cells, id_column: str, min_numeric_ratio: float = 0.9
) -> DataFrame:
    """Return each non-numeric ``cell_text`` in mostly numeric columns, with its ``n_cells`` and ``first_id``.

    A column is mostly numeric if at least ``min_numeric_ratio`` of its non-empty cells are numbers.
    """
    text_counts = materialize(
        aggregate(
            cells.rows.where("cell != ''"),
            [*cells.keys, f"IF({is_number('cell')}, NULL, cell) AS cell_text"],
            n_cells="count(*)",
            first_id=f"min({id_column})",
        )
    )
    totals = aggregate(
        text_counts,
        cells.keys,
        n_all="sum(n_cells)",
        n_numbers="sum(IF(cell_text IS NULL, n_cells, 0))",
    )
    mostly_numeric = totals.where(
        f"n_numbers < n_all AND n_numbers >= n_all * {Decimal(str(min_numeric_ratio)):f}BD"
    )
    return join_lookup(
        text_counts.where("cell_text IS NOT NULL"),
        mostly_numeric.select(*cells.keys),
        cells.keys,
        unique="cell_text",
    )


def find_placeholders(cells: Cells, min_distinct: int = 11) -> DataFrame:
    """Return each column's missing-value ``placeholder`` rows with ``kind`` (word or number), ``n_cells`` and ``share``.

    Placeholder words are always reported. A placeholder number is reported only if it is the unique mode of a column
    with at least ``min_distinct`` distinct numbers, since otherwise it may well be a real measurement.
    """
    normalized_word = (
        f"translate(trim(cell), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    word_pattern = sql.text(
        rf"(?i)\A *+(?:{'|'.join(map(re.escape, PLACEHOLDER_WORDS))}) *+\z"
    )
    frequencies = aggregate(
        evaluate_once(cells.rows, "parsed", number("cell")),
        [
            *cells.keys,
            f"IF({is_finite('parsed')}, parsed, NULL) AS value",
            f"IF(NOT {is_finite('parsed')} AND cell != '' AND cell RLIKE {word_pattern}, {normalized_word}, NULL) AS word",
        ],
        n_cells="count(*)",
    )
    is_placeholder_number = (
        f"coalesce(value IN ({', '.join(map(sql.double, PLACEHOLDER_NUMBERS))}), false)"
    )
    # The collected lists are bounded: each holds at most one entry per placeholder.
    column_stats = aggregate(
        frequencies,
        cells.keys,
        n_rows="sum(n_cells)",
        n_distinct="count(value)",
        most_ordinary=f"coalesce(max(n_cells) FILTER (WHERE value IS NOT NULL AND NOT {is_placeholder_number}), 0)",
        words="collect_list(struct(word AS placeholder, 'word' AS kind, n_cells)) FILTER (WHERE word IS NOT NULL)",
        numbers="collect_list(struct(string(int(value)) AS placeholder, 'number' AS kind, n_cells))"
        f" FILTER (WHERE {is_placeholder_number})",
    )
    is_mode = "it.n_cells > most_ordinary AND size(filter(numbers, other -> other.n_cells >= it.n_cells)) = 1"
    placeholders_expr = f"concat(words, filter(numbers, it -> n_distinct >= {min_distinct} AND {is_mode}))"
    return column_stats.selectExpr(
        *cells.keys, "n_rows", f"inline({placeholders_expr})"
    ).selectExpr(
        *cells.keys, "placeholder", "kind", "n_cells", "n_cells / n_rows AS share"
    )
