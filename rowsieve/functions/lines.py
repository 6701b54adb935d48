"""SQL expressions for parsing a line of delimited text into cells.

A cell that starts with a double quote is quoted: it may contain separators, and quotes inside it are escaped by
doubling. Any other quote is treated as a literal, and whitespace is not trimmed. A line is malformed (*broken*) if a
quoted cell is not closed immediately before a separator or the end of the line.

``separator`` is a SQL expression, so files with different separators can share one table.
"""

import string
from collections.abc import Callable

from rowsieve.functions import sql

TAB = "\t"
COMMA = ","

# Possessive quantifiers prevent recursion in Java's regex engine, which would overflow the stack on long cells.
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'


def separator_for_format(file_format: str) -> str:
    """Return a comma for the ``csv`` format, and a tab for any other format or null."""
    return f"IF({file_format} = 'csv', {sql.text(COMMA)}, {sql.text(TAB)})"


def split_ignoring_quotes(line: str, separator: str) -> str:
    """Split a line on every separator, treating quotes as literals and keeping empty fields."""
    return _branch_on_separator(
        separator, lambda sep: f"split({line}, {sql.text(sep)})"
    )


def is_parsable(line: str, sep: str) -> str:
    """Check that a line is not null, empty or malformed when parsed with the separator character ``sep``."""
    cell_pattern = f'(?:{_QUOTED_CELL}|(?!")[^{_escape_regex_char(sep)}]*+)'
    line_pattern = sql.text(
        rf"\A{cell_pattern}(?:{_escape_regex_char(sep)}{cell_pattern})*+\z"
    )
    return f"""(coalesce({line}, '') != '' AND (NOT contains({line}, '"') OR {line} RLIKE {line_pattern}))"""


def has_unquoted_line_break(record: str, sep: str) -> str:
    """Check whether a multiline record contains a line break outside a quoted cell."""
    quoted_cell_pattern = sql.text(f"(?<![^{_escape_regex_char(sep)}]){_QUOTED_CELL}")
    return f"contains({record}, '\\n') AND contains(regexp_replace({record}, {quoted_cell_pattern}, ''), '\\n')"


def split_cells(line: str, separator: str) -> str:
    """Parse a line into an array of unquoted cells, or return null if the line is null, empty or malformed."""
    return _branch_on_separator(separator, lambda sep: split_cells_on_char(line, sep))


def split_cells_on_char(line: str, sep: str) -> str:
    """Parse a line like ``split_cells``, using the constant separator character ``sep``."""
    cell_pattern = sql.text(
        f"({_QUOTED_CELL}|[^{_escape_regex_char(sep)}]*+){_escape_regex_char(sep)}"
    )
    raw_cells = (
        f"regexp_extract_all(concat({line}, {sql.text(sep)}), {cell_pattern}, 1)"
    )
    unquoted = """IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE WHEN NOT {is_parsable(line, sep)} THEN NULL
                    WHEN contains({line}, '"') THEN transform({raw_cells}, raw -> {unquoted})
                    ELSE split({line}, {sql.text(_escape_regex_char(sep))}) END"""


def _escape_regex_char(character: str) -> str:
    """Escape a character for use in a regex, inside or outside a character class."""
    return f"\\{character}" if character in string.punctuation else character


def _branch_on_separator(separator: str, build_expr: Callable[[str], str]) -> str:
    """Build one branch per separator so that each regex is a constant and is compiled only once."""
    return (
        f"IF({separator} = {sql.text(COMMA)}, {build_expr(COMMA)}, {build_expr(TAB)})"
    )
