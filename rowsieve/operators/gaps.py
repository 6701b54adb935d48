"""Detecting, counting and filling missing values.

``meaning`` selects which values count as missing: ``blank``, ``missing`` or ``na``. See ``rowsieve.functions.cells``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import cells, sql
from rowsieve.operators.profile import MAX_MISSING_RATIO, is_sparse_expr
from rowsieve.operators.rows import get_string_columns
from rowsieve.plans.shaping import aggregate, filter_with_optimizer_barrier
from rowsieve.plans.storage import materialize_with_stats


def flag_missing(df: DataFrame, meaning: str = "missing") -> DataFrame:
    """Replace each string column with a boolean missing-value flag. Other columns are unchanged."""
    return df.withColumns(
        {
            name: F.expr(cells.MISSING_PREDICATES[meaning](sql.quote(name)))
            for name in get_string_columns(df)
        }
    )


def fill_missing(
    df: DataFrame,
    value: str = "0",
    meaning: str = "missing",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace missing values in ``columns`` (default: all string columns) with ``value``."""

    def fill_expr(cell: str) -> str:
        return (
            f"IF({cells.MISSING_PREDICATES[meaning](cell)}, {sql.text(value)}, {cell})"
        )

    columns = get_string_columns(df) if columns is None else columns
    return df.withColumns(
        {name: F.expr(fill_expr(sql.quote(name))) for name in columns}
    )


def with_missing_column_names(
    df: DataFrame, columns: Sequence[str], meanings: Sequence[str] = ("blank",)
) -> DataFrame:
    """Add a ``<meaning>_columns`` array for each of ``meanings``, listing the ``columns`` missing in the row."""
    exprs = (
        f"{cells.matching_column_names(columns, cells.MISSING_PREDICATES[meaning])} AS {meaning}_columns"
        for meaning in meanings
    )
    return df.selectExpr("*", *exprs)


def with_blank_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``n_blank``, the number of ``columns`` that are blank in the row."""
    return df.selectExpr(
        "*", f"{cells.count_matching_columns(columns, cells.is_blank)} AS n_blank"
    )


def count_present_cells(df: DataFrame, meaning: str = "blank") -> DataFrame:
    """Add ``n_present``, the number of non-missing string values in the row."""
    columns = get_string_columns(df)
    return df.selectExpr(
        "*",
        f"{len(columns)} - {cells.count_matching_columns(columns, cells.MISSING_PREDICATES[meaning])} AS n_present",
    )


def filter_rows_with_missing(
    df: DataFrame, columns: Sequence[str] | None = None, meaning: str = "blank"
) -> DataFrame:
    """Return the rows with a missing value in any of ``columns`` (default: all string columns)."""
    columns = get_string_columns(df) if columns is None else columns
    present_conditions = [
        f"NOT {cells.MISSING_PREDICATES[meaning](sql.quote(name))}" for name in columns
    ]
    return filter_with_optimizer_barrier(df, f"NOT ({sql.all_of(present_conditions)})")


def summarize_missing_patterns(
    df: DataFrame, id_column: str, meaning: str = "blank"
) -> DataFrame:
    """Return each distinct set of missing ``columns`` with its ``n_rows``, ``first_id`` and ``share`` of all rows."""
    pattern_expr = cells.matching_column_names(
        get_string_columns(df), cells.MISSING_PREDICATES[meaning]
    )
    counts = aggregate(
        df,
        [f"{pattern_expr} AS columns"],
        n_rows="count(*)",
        first_id=f"min({sql.quote(id_column)})",
    )
    patterns = materialize_with_stats(counts, total="coalesce(sum(n_rows), 1)")
    return patterns.rows.selectExpr(
        "*", f"n_rows / {patterns.metrics['total']} AS share"
    )


def compute_missing_rates(
    df: DataFrame,
    columns: Sequence[str],
    group_by: dict[str, str],
    max_missing: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and an ``over_limit`` flag for each group and column.

    ``group_by`` maps grouping column names to their SQL expressions. ``df`` may be a streaming DataFrame.
    """
    count_exprs = (
        f"named_struct('column_name', {sql.text(name)}, 'n_missing', count_if({cells.is_missing(sql.quote(name))}))"
        for name in columns
    )
    group_keys = [f"{expression} AS {name}" for name, expression in group_by.items()]
    counts_df = aggregate(
        df, group_keys, n_rows="count(*)", counts=f"array({', '.join(count_exprs)})"
    )
    return counts_df.selectExpr(*group_by, "n_rows", "inline(counts)").selectExpr(
        *group_by,
        "column_name",
        "n_rows",
        "n_missing",
        f"{is_sparse_expr(max_missing)} AS over_limit",
    )
