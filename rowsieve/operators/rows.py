"""Row-level filtering, sampling, numbering and ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import cells, sql
from rowsieve.functions.sampling import is_sampled
from rowsieve.plans.ordering import number_rows, with_position
from rowsieve.plans.shaping import top_n_per_group, filter_with_optimizer_barrier
from rowsieve.plans.storage import materialize

# Scores that depend on sums or scaling are rounded to this many decimal places for ranking.
RANKING_DECIMALS = 6


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, which hold the cells of a raw export."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def cast_to_strings(df: DataFrame, id_column: str) -> DataFrame:
    """Cast every column except the id to string, so that a typed table can be treated like a raw export."""
    to_cast = [
        name for name, dtype in df.dtypes if dtype != "string" and name != id_column
    ]
    return (
        df.withColumns({name: F.expr(f"string({sql.quote(name)})") for name in to_cast})
        if to_cast
        else df
    )


def drop_header_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows that repeat the header, as found in concatenated exports.

    ``columns`` defaults to the string columns, and ``header`` defaults to the names in ``columns``.
    """
    columns = get_string_columns(df) if columns is None else columns
    conditions = [
        f"{cells.null_to_empty(sql.quote(name))} = {sql.text(cell)}"
        for name, cell in zip(columns, header or columns)
    ]
    return (
        filter_with_optimizer_barrier(df, f"NOT ({sql.all_of(conditions)})")
        if conditions
        else df
    )


def drop_blank_key_rows(df: DataFrame, column: str | None = None) -> DataFrame:
    """Drop rows where ``column`` is null or empty. Defaults to the first string column."""
    return df.where(f"{sql.quote(column or get_string_columns(df)[0])} != ''")


def with_row_id(
    df: DataFrame, order_by: Sequence[str] = (), name: str = "id"
) -> DataFrame:
    """Add consecutive 0-based row ids, sorted by ``order_by`` if given and otherwise in the current row order."""
    return (
        number_rows(df, order_by, name)
        if order_by
        else with_position(materialize(df), name)
    )


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with column ``n_rows``."""
    return df.selectExpr("count(*) AS n_rows")


def sample_rows(
    df: DataFrame, key: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample each row with probability ``fraction``, deterministically for a given unique ``key`` and seed."""
    return df.where(is_sampled([key], fraction, seed))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``."""
    return df.orderBy(sql.quote(order_by)).limit(n)


def top_outliers(
    scores: DataFrame,
    score_column: str,
    n: int = 10,
    *,
    per: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Return the top ``n`` rows by score, overall or ``per`` group, with a 1-based ``outlier_rank``.

    Ties are broken by ascending ``id``. If ``decimals`` is set, scores are rounded first so that floating-point noise
    cannot break a tie.
    """
    sort_key = (
        score_column if decimals is None else f"round({score_column}, {decimals})"
    )
    if per:
        return top_n_per_group(scores, per, f"{sort_key} DESC, id", n, "outlier_rank")
    top_rows = (
        scores.selectExpr(f"{sort_key} AS key", "id", "struct(*) AS row")
        .orderBy(F.desc("key"), "id")
        .limit(n)
    )
    ranked = top_rows.agg(
        F.expr(
            "sort_array(collect_list(struct(key, ~id AS seniority, row)), false) AS best"
        )
    )
    return ranked.selectExpr("posexplode(best)").selectExpr(
        "col.row.*", "pos + 1 AS outlier_rank"
    )


def query_temp_view(df: DataFrame, statement: str, view_name: str = "sd") -> DataFrame:
    """Register ``df`` as a temporary view and run a SQL statement against it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(statement)
