"""Read text files as numbered lines and parsed records. Each file is split across tasks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.errors import InputError
from rowsieve.functions import sql
from rowsieve.functions.lines import has_unquoted_line_break, split_cells_on_char
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.shaping import aggregate, evaluate_once
from rowsieve.plans.storage import materialize, materialize_with_stats

# Row provenance: the file path, the split's start offset, and a serial number that is consecutive within a split.
ORIGIN_COLUMNS = ("_path", "_offset", "_serial")
_SPLIT_KEYS = ["_path", "_offset"]


@dataclass(frozen=True)
class Records:
    """The materialized ``cells`` of all non-empty records (null if malformed), and those of the ``first`` record."""

    rows: DataFrame
    first: list[str]
    has_rejects: bool

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, sep: str, multiline: bool
    ) -> "Records":
        """Parse text once. Unless ``multiline``, each line is a record, so a stray quote corrupts only that line."""
        if len(sep) != 1 or sep in '"\r\n':
            raise InputError(f"{sep!r} cannot separate cells")
        lines_df = with_origin(
            spark.read.text(path, lineSep="\n" if multiline else None)
        )
        records_df = (
            _merge_multiline_records(lines_df) if multiline else lines_df
        ).where("value != ''")
        is_bad_merge = has_unquoted_line_break("value", sep) if multiline else "false"
        parsed_df = evaluate_once(
            records_df,
            "cells",
            f"IF({is_bad_merge}, NULL, {split_cells_on_char('value', sep)})",
        )
        materialized = materialize_with_stats(
            parsed_df.selectExpr(
                *ORIGIN_COLUMNS, "cells", "IF(cells IS NULL, value, NULL) AS broken"
            ),
            first=f"min(IF(cells IS NULL, NULL, struct({', '.join(ORIGIN_COLUMNS)}, cells))).cells",
            is_ragged="min(array_size(cells)) != max(array_size(cells))",
            first_broken=f"min(IF(cells IS NULL, struct({', '.join(ORIGIN_COLUMNS)}, left(broken, 80)), NULL))",
        )
        first_record, is_ragged, first_malformed = (
            materialized.metrics[name]
            for name in ("first", "is_ragged", "first_broken")
        )
        if multiline and first_malformed:
            raise InputError(
                f"a misplaced quote in {first_malformed[0]} hides where records end, from {first_malformed[-1]!r} on"
            )
        if first_record is None:
            raise InputError(f"{path} has no records")
        return cls(
            materialized.rows, list(first_record), bool(is_ragged or first_malformed)
        )

    def table(self, *, header: bool, position: str | None) -> DataFrame:
        """Return the records that have as many cells as the first record, as columns ``_1``, ``_2``, ...

        If ``position`` is given, a zero-based row index with that name is prepended. With ``header``, records equal
        to the first are dropped. Empty cells become null.
        """
        df = self.rows.where(f"array_size(cells) = {len(self.first)}")
        df = df.where(f"cells != {sql.string_array(self.first)}") if header else df
        columns = [
            f"nullif(get(cells, {index}), '') AS _{index + 1}"
            for index in range(len(self.first))
        ]
        if position is None:
            return df.selectExpr(*columns)
        df = df.withColumn("_serial", F.monotonically_increasing_id())
        return with_positions(df, compute_split_offsets(df)).selectExpr(
            f"_position AS {sql.quote(position)}", *columns
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records with their ``path``, ``reason``, and either ``broken`` text or ``cells``."""
        num_columns = len(self.first)
        reason_expr = f"CASE WHEN cells IS NULL THEN 'broken' WHEN size(cells) < {num_columns} THEN 'short' ELSE 'long' END"
        rejected_df = self.rows.where(f"NOT array_size(cells) <=> {num_columns}")
        return rejected_df.selectExpr(
            "_path AS path", f"{reason_expr} AS reason", "broken", "cells"
        )


def with_origin(scan_df: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMNS`` to a file scan. The values are valid for one execution only, so materialize the result."""
    origin_exprs = (
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _offset",
    )
    return scan_df.selectExpr(
        "*", *origin_exprs, "monotonically_increasing_id() AS _serial"
    )


def compute_split_offsets(df: DataFrame) -> DataFrame:
    """Compute each file split's file index and the offset that converts its serial numbers to global row positions.

    The unpartitioned window processes only one row per split, so its size is on the order of the scan's task count.
    """
    return aggregate(df, _SPLIT_KEYS, size="count(*)", first="min(_serial)").selectExpr(
        *_SPLIT_KEYS,
        "dense_rank() OVER (ORDER BY _path) - 1L AS _file",
        "sum(size) OVER (ORDER BY _path, _offset) - size - first AS _shift",
    )


def with_positions(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add each row's ``_file`` index and zero-based ``_position``, ordered by file path and position in the file."""
    return join_lookup(df, splits_df, _SPLIT_KEYS, unique="_serial").selectExpr(
        "*", "_serial + _shift AS _position"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of records with a line break in a quoted cell, preserving file order within each split.

    Only the first and the last line of such a record have an odd number of quotes. A running count of those lines
    therefore identifies the record that each line belongs to, even across splits.
    """
    quote_parity_expr = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
    )
    lines_df = materialize(lines_df.selectExpr("*", f"{quote_parity_expr} AS odd"))
    splits = aggregate(lines_df, _SPLIT_KEYS, n_odd="sum(odd)").selectExpr(
        *_SPLIT_KEYS,
        "sum(n_odd) OVER (PARTITION BY _path ORDER BY _offset) - n_odd AS earlier",
        "sum(n_odd) OVER (PARTITION BY _path) % 2 = 1 AS ends_open",
    )
    splits = materialize_with_stats(splits, unclosed="min(IF(ends_open, _path, NULL))")
    if unclosed_quote_path := splits.metrics["unclosed"]:
        raise InputError(f"a quote in {unclosed_quote_path} is never closed")
    running_count_expr = (
        "earlier + sum(odd) OVER (PARTITION BY _path, _offset ORDER BY _serial) AS seen"
    )
    counted_df = join_lookup(
        lines_df, splits, _SPLIT_KEYS, unique="_serial"
    ).selectExpr("*", running_count_expr)
    record_id_expr = (
        "IF(odd = 1 OR seen % 2 = 1, -((seen + 1) DIV 2), _serial) AS record"
    )
    grouped_df = aggregate(
        counted_df,
        ["_path", record_id_expr],
        parts="sort_array(collect_list(struct(_offset, _serial, value)))",
    )
    value_expr = r"regexp_replace(array_join(parts.value, '\n'), '\r\\z', '') AS value"
    records_df = grouped_df.selectExpr(
        "_path",
        "parts[0]._offset AS _offset",
        "parts[0]._serial AS _serial",
        value_expr,
    )
    return records_df.repartition(*_SPLIT_KEYS).sortWithinPartitions(*ORIGIN_COLUMNS)
