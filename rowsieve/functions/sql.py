"""Helpers for quoting identifiers and escaping literals in Spark SQL expressions."""

import math
from collections.abc import Iterable, Sequence


def quote(name: str) -> str:
    """Quote a column name as an identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal. Dollar signs are escaped to prevent Spark's ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float) -> str:
    """Build a double literal that round-trips to exactly ``value``."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array(items: Iterable[str], element_type: str) -> str:
    """Build an array from the given expressions, casting to an array of ``element_type`` if there are none."""
    items_sql = ", ".join(items)
    return (
        f"array({items_sql})"
        if items_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def string_array(values: Iterable[str]) -> str:
    """Build an array literal of strings."""
    return array(map(text, values), "STRING")


def double_array(values: Iterable[float]) -> str:
    """Build an array literal of doubles."""
    return array(map(double, values), "DOUBLE")


def cell_array(columns: Iterable[str]) -> str:
    """Combine the given string columns into one array."""
    return array(map(quote, columns), "STRING")


def all_of(conditions: Sequence[str]) -> str:
    """Combine conditions with AND as a balanced tree, so that thousands of them cannot overflow the stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "true"
    mid = len(conditions) // 2
    return f"({all_of(conditions[:mid])} AND {all_of(conditions[mid:])})"


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make column names unique, ignoring case, by suffixing duplicates and ``taken`` names with ``_2``, ``_3``, ..."""
    names = list(names)
    used = {name.lower() for name in taken}
    reserved = {name.lower() for name in names}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
