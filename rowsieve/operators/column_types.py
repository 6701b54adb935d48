"""Type inference and casting for the string columns of a raw table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowsieve.functions import cells, sql
from rowsieve.operators.profile import Cells, infer_types
from rowsieve.operators.rows import get_string_columns
from rowsieve.plans.shaping import evaluate_once

# Integers of this magnitude or larger can lose precision in a double.
MAX_EXACT_INTEGER = 2**53


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest compatible type (long, double or string), with NA tokens as null."""
    columns = get_string_columns(df)
    inferred = (
        infer_types(Cells.of_table(df, columns))
        .select("col_no", "inferred_type")
        .collect()
    )
    types = dict.fromkeys(columns, "double") | {
        columns[col_no - 1]: dtype for col_no, dtype in inferred
    }

    def cast_expr(name: str) -> str:
        cell = sql.quote(name)
        if name not in types:
            return cell
        casts = {
            "long": f"try_cast({cell} AS BIGINT)",
            "double": cells.cast_validated_number(cell),
            "string": cell,
        }
        return f"IF({cells.is_na(cell)}, NULL, {casts[types[name]]}) AS {cell}"

    return df.selectExpr(*map(cast_expr, df.columns))


def apply_declared_types(
    df: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Cast string columns to their declared ``bigint``, ``double`` or ``string`` type, with NA tokens as null.

    Returns the valid rows after casting, and the rejected rows unchanged with their ``failing_columns``. A numeric
    value is valid if it is finite and, for a bigint, also an integer in any notation.
    """
    numeric_cols = [
        name for name in df.columns if types.get(name, "string") != "string"
    ]
    parsed_df = evaluate_once(df, "_values", cells.numbers(numeric_cols))
    value_exprs = {
        name: f"get(_values, {position})" for position, name in enumerate(numeric_cols)
    }
    allows_fraction = sql.array(
        (str(types[name] == "double") for name in numeric_cols), "BOOLEAN"
    )
    is_integer = f"abs(_values[i]) < {sql.double(MAX_EXACT_INTEGER)} AND _values[i] = rint(_values[i])"
    is_valid = f"{cells.is_finite('_values[i]')} AND ({allows_fraction}[i] OR {is_integer}) OR {cells.is_na('cell')}"
    failures = f"transform({sql.cell_array(numeric_cols)}, (cell, i) -> IF({is_valid}, NULL, {sql.string_array(numeric_cols)}[i]))"

    def cast_expr(name: str) -> str:
        cell = sql.quote(name)
        if name in value_exprs:
            return f"CAST(nanvl({value_exprs[name]}, NULL) AS {types[name]}) AS {cell}"
        return (
            f"IF({cells.is_na(cell)}, NULL, {cell}) AS {cell}"
            if name in types
            else cell
        )

    checked_df = evaluate_once(
        parsed_df, "failing_columns", f"array_compact({failures})"
    )
    valid_df = checked_df.where("size(failing_columns) = 0").selectExpr(
        *map(cast_expr, df.columns)
    )
    return valid_df, checked_df.where("size(failing_columns) > 0").drop("_values")
