"""Parsing of many delimited files with different schemas as a single DataFrame of lines."""

from functools import cached_property

from pyspark.sql import DataFrame

from rowsieve.functions import sql
from rowsieve.functions.lines import (
    COMMA,
    TAB,
    is_parsable,
    separator_for_format,
    split_cells,
)
from rowsieve.operators.profile import Cells
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.shaping import aggregate, evaluate_once, repartition_if_small
from rowsieve.plans.storage import Stored, materialize_with_stats

COLUMN_KEYS = ["file_id", "col_no"]

_LINE_STATUS_EXPR = """CASE WHEN coalesce(line, '') = '' THEN 'empty'
                  WHEN cells IS NULL THEN 'broken'
                  WHEN line_id = header_line_id THEN 'header'
                  WHEN size(cells) < size(column_names) THEN 'short'
                  WHEN size(cells) > size(column_names) THEN 'long'
                  WHEN cells = column_names THEN 'header_repeat'
                  ELSE 'data' END"""


def with_cells(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each line's ``separator`` and ``cells`` (null for empty or malformed lines). No header is required."""
    csv_files = catalog.where("file_format = 'csv'").select("file_id", "file_format")
    with_format = join_lookup(
        lines, csv_files, ["file_id"], unique="line_id", how="left"
    )
    with_separator = with_format.selectExpr(
        *lines.columns, f"{separator_for_format('file_format')} AS separator"
    )
    return evaluate_once(with_separator, "cells", split_cells("line", "separator"))


class DelimitedFiles:
    """Per-file parser for lines ``(line_id, file_id, line)`` described by a catalog ``(file_id, file_format, ...)``.

    A file's header is its first line, by ``line_id``, that is neither empty nor malformed. Its data lines are the
    later lines that have the same number of cells and do not repeat the header. A large file is never gathered into
    a single task, so it parallelizes as well as many small files.
    """

    def __init__(self, lines: DataFrame, catalog: DataFrame):
        self.lines, self.catalog = lines, catalog

    @cached_property
    def headers(self) -> Stored:
        """The ``n_lines``, ``separator``, ``header_line_id`` and ``column_names`` of each file that has lines.

        The first parsable line is computed for both separators, so the catalog is joined per file instead of per line.
        """

        def first_parsable_line(sep: str) -> str:
            return f"min_by(struct(line_id, line), IF({is_parsable('line', sep)}, line_id, NULL))"

        candidates = aggregate(
            self.lines,
            ["file_id"],
            n_lines="count(*)",
            tab=first_parsable_line(TAB),
            comma=first_parsable_line(COMMA),
        )
        header_lines = candidates.join(
            self.catalog.select("file_id", "file_format"), "file_id", "left"
        ).selectExpr(
            "file_id",
            "n_lines",
            f"{separator_for_format('file_format')} AS separator",
            f"IF({separator_for_format('file_format')} = {sql.text(COMMA)}, comma, tab) AS header",
        )
        names_expr = f"{split_cells('header.line', 'separator')} AS column_names"
        headers = header_lines.selectExpr(
            "file_id",
            "n_lines",
            "separator",
            "header.line_id AS header_line_id",
            names_expr,
        )
        return materialize_with_stats(headers, most_lines="coalesce(max(n_lines), 0)")

    @cached_property
    def parsed(self) -> DataFrame:
        """Every line with its ``cells`` and ``status``: header, data, header_repeat, short, long, broken or empty."""
        return self._parse(self.headers)

    @property
    def data_lines(self) -> DataFrame:
        """``(line_id, file_id, cells)`` of the data lines."""
        return self.parsed.where("status = 'data'").select(
            "line_id", "file_id", "cells"
        )

    def data_lines_with(self, file_metadata: DataFrame) -> DataFrame:
        """Return ``data_lines`` inner-joined with ``file_metadata`` on ``file_id``.

        The metadata is joined to the headers first, so the lines go through only one join, before they are split.
        """
        extra_columns = [name for name in file_metadata.columns if name != "file_id"]
        parsed = self._parse(
            materialize_with_stats(self.headers.rows.join(file_metadata, "file_id")),
            *extra_columns,
        )
        return parsed.where("status = 'data'").select(
            "line_id", "file_id", "cells", *extra_columns
        )

    @property
    def rejects(self) -> DataFrame:
        """``(line_id, file_id, reason, line)`` of the short, long and broken lines."""
        rejected = self.parsed.where("status IN ('short', 'long', 'broken')")
        return rejected.selectExpr("line_id", "file_id", "status AS reason", "line")

    @property
    def cells(self) -> Cells:
        """The cells of all data lines, each with its ``line_id``."""
        exploded = self.data_lines.selectExpr(
            "file_id", "line_id", "posexplode(cells) AS (place, cell)"
        )
        return Cells(
            exploded.selectExpr("file_id", "place + 1 AS col_no", "line_id", "cell"),
            COLUMN_KEYS,
        )

    @property
    def columns(self) -> DataFrame:
        """``(file_id, col_no, column_name)`` for every cell of every header."""
        exploded = self.headers.rows.selectExpr(
            "file_id", "posexplode(column_names) AS (place, column_name)"
        )
        return exploded.selectExpr("file_id", "place + 1 AS col_no", "column_name")

    def for_every_column(self, profile: DataFrame, **defaults: str) -> DataFrame:
        """Left-join all header columns to a profile of ``cells``. Columns without data get 0 or the ``defaults``."""
        full_profile = self.columns.join(profile, COLUMN_KEYS, "left").fillna(0)
        return full_profile.fillna(defaults) if defaults else full_profile

    def numbered(self, lines: DataFrame) -> DataFrame:
        """Add ``row_no``, a zero-based row number over the given lines of each file."""
        return number_rows(
            lines,
            ["line_id"],
            "row_no",
            per=["file_id"],
            largest_group=self.headers.metrics["most_lines"],
        )

    def _parse(self, headers: Stored, *extra_columns: str) -> DataFrame:
        lines = join_lookup(
            repartition_if_small(self.lines, "line_id"),
            headers,
            ["file_id"],
            unique="line_id",
        )
        split_df = evaluate_once(lines, "cells", split_cells("line", "separator"))
        return split_df.selectExpr(
            "line_id",
            "file_id",
            "line",
            "cells",
            f"{_LINE_STATUS_EXPR} AS status",
            *extra_columns,
        )
