"""SQL expressions for parsing string cells as numbers and detecting missing values.

There are three definitions of a missing value, because downstream tools disagree:

* **blank**: null, empty, or the literal ``""`` that some writers emit for an empty field;
* **missing**: null, empty, or any spelling of NaN, i.e. the values that break arithmetic;
* **na**: null, empty, or one of the tokens that DataFrame readers parse as "not available".

The predicates in this module never return null.
"""

from collections.abc import Callable, Sequence

from rowsieve.functions import sql

# Matches decimal or scientific notation, infinity or NaN, ignoring case, with optional sign and surrounding whitespace.
# The quantifiers are possessive so that a very long cell is rejected in linear time.
NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?|nan)\s*+\z"
)
NAN_PATTERN = r"(?i)\A\s*+[+-]?nan\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"

# The strings that pandas parses as NA by default.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

CellPredicate = Callable[[str], str]


def null_to_empty(cell: str) -> str:
    """Replace null with the empty string."""
    return f"coalesce({cell}, '')"


def is_blank(cell: str) -> str:
    """Check whether the cell is null, empty or exactly two double quotes."""
    return f"({null_to_empty(cell)} IN ('', '\"\"'))"


def is_missing(cell: str) -> str:
    """Check whether the cell is null, empty or NaN. Testing for an "a" first skips the regex for most numbers."""
    may_be_nan = f"(contains({cell}, 'a') OR contains({cell}, 'A'))"
    return f"({null_to_empty(cell)} = '' OR ({may_be_nan} AND {cell} RLIKE r'{NAN_PATTERN}'))"


def is_na(cell: str) -> str:
    """Check whether the cell is null or exactly matches one of ``NA_TOKENS``."""
    return f"({null_to_empty(cell)} IN ({', '.join(map(sql.text, NA_TOKENS))}))"


MISSING_PREDICATES: dict[str, CellPredicate] = {
    "blank": is_blank,
    "missing": is_missing,
    "na": is_na,
}


def is_number(cell: str) -> str:
    """Check whether the entire cell is a number, including infinity and NaN."""
    return f"({null_to_empty(cell)} RLIKE r'{NUMBER_PATTERN}')"


def is_non_number(cell: str) -> str:
    """Check whether the cell is non-empty and not a number."""
    return f"({null_to_empty(cell)} != '' AND NOT {is_number(cell)})"


def is_long(cell: str) -> str:
    """Check whether the cell is an integer literal that fits in 64 bits."""
    return f"({null_to_empty(cell)} RLIKE r'{INTEGER_PATTERN}' AND try_cast({cell} AS BIGINT) IS NOT NULL)"


def number(cell: str) -> str:
    """Parse the cell as a double, or return null if it is not a number."""
    return f"IF({is_number(cell)}, {cast_validated_number(cell)}, NULL)"


def cast_validated_number(cell: str) -> str:
    """Cast a cell already validated by ``is_number`` to double. Adding zero normalizes -0 to 0."""
    return f"(coalesce(try_cast({cell} AS DOUBLE), double('NaN')) + 0D)"


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def numbers(columns: Sequence[str]) -> str:
    """Parse the given string columns into an array of doubles, with null for non-numeric cells."""
    return f"transform({sql.cell_array(columns)}, cell -> {number('cell')})"


def to_numbers_or_zero(cell_array: str) -> str:
    """Parse an array of cells as doubles, replacing NaN and non-numeric cells with 0. Infinities are preserved."""
    return f"transform({cell_array}, cell -> nanvl(coalesce({number('cell')}, 0D), 0D))"


def all_finite(values: str) -> str:
    """Check whether every element of an array of doubles is finite."""
    return f"forall({values}, value -> {is_finite('value')})"


def fill_non_finite(values: str, fill_value: float) -> str:
    """Replace the non-finite elements of an array of doubles with ``fill_value``."""
    return f"transform({values}, value -> IF({is_finite('value')}, value, {sql.double(fill_value)}))"


def count_matching_columns(columns: Sequence[str], predicate: CellPredicate) -> str:
    """Count the given columns that satisfy ``predicate`` in each row."""
    return f"size({matching_column_names(columns, predicate)})"


def matching_column_names(columns: Sequence[str], predicate: CellPredicate) -> str:
    """Return the names of the columns that satisfy ``predicate`` in each row, in the order given."""
    name_exprs = (
        f"IF({predicate(sql.quote(name))}, {sql.text(name)}, NULL)" for name in columns
    )
    return f"array_compact({sql.array(name_exprs, 'STRING')})"
