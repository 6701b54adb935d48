"""Readers and writers for TSV and CSV files, where quotes inside a cell are escaped by doubling."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rowsieve.errors import InputError
from rowsieve.functions import sql
from rowsieve.functions.lines import TAB, split_ignoring_quotes
from rowsieve.operators.column_types import with_inferred_types
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import materialize
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.records import (
    Records,
    compute_split_offsets,
    with_origin,
    with_positions,
)

logger = logging.getLogger("rowsieve")

_QUOTE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_positional(
    spark: SparkSession,
    path: str,
    sep: str = TAB,
    *,
    id_column: str | None = None,
    multiline: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Read headerless text into string columns ``_1``, ``_2``, ... Empty cells are null.

    ``id_column`` adds each row's 0-based position. No line is dropped silently: lines with malformed quoting, or a
    different cell count than the first line, are written to the ``rejected_lines`` table in ``output`` with a warning.

    With ``multiline``, quoted cells may contain line breaks. A misplaced quote is then an error, because subsequent
    records could be parsed as part of the quoted cell.
    """
    return _read_records(spark, path, sep, multiline, output).table(
        header=False, position=id_column
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = TAB,
    *,
    id_column: str | None = None,
    multiline: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Like ``read_positional``, but use the first record as the header. Repeated header rows are dropped.

    If ``id_column`` is in the header, it must contain unique integers. Otherwise it is added with the row positions.
    """
    records = _read_records(spark, path, sep, multiline, output)
    columns = sql.make_unique_names(
        name or f"_{index}" for index, name in enumerate(records.first, start=1)
    )
    if id_column is not None and id_column not in columns:
        return records.table(header=True, position=id_column).toDF(
            id_column, *sql.make_unique_names(columns, [id_column])
        )
    df = records.table(header=True, position=None).toDF(*columns)
    if id_column is not None:
        require_unique_ids(df, id_column, path)
    return df


def read_typed(
    spark: SparkSession, path: str, sep: str = TAB, **read_options: str | bool | None
) -> DataFrame:
    """Like ``read_delimited``, but convert NA tokens to null and infer long, double or string types from all rows."""
    return with_inferred_types(read_delimited(spark, path, sep, **read_options))


def read_split_lines(spark: SparkSession, path: str, sep: str = TAB) -> DataFrame:
    """Read each line into a ``pieces`` array, splitting on every delimiter and ignoring quotes."""
    return spark.read.text(path).selectExpr(
        f"{split_ignoring_quotes('value', sql.text(sep))} AS pieces"
    )


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read any number of text files as lines ``(line_id, file_id, line)`` and files ``(file_id, path, file_format)``.

    File IDs are assigned in path order. Files with a ``.csv`` extension get the format ``csv``.
    """
    lines = materialize(
        with_origin(spark.read.option("recursiveFileLookup", True).text(path))
    )
    splits = materialize(compute_split_offsets(lines))
    is_csv = r"_path RLIKE r'(?i)\.csv(\.\w+)?$'"
    files = splits.selectExpr(
        "_file AS file_id",
        "_path AS path",
        f"IF({is_csv}, 'csv', 'tsv') AS file_format",
    )
    numbered_lines = with_positions(lines, splits).selectExpr(
        "_position AS line_id", "_file AS file_id", "value AS line"
    )
    return numbered_lines, files.distinct()


def write_delimited(
    df: DataFrame, path: str, sep: str = TAB, *, header: bool = True
) -> None:
    """Write delimited files to a new directory. Every cell is quoted, so any text round-trips unchanged."""
    writer = df.write.options(
        **_QUOTE_OPTIONS,
        sep=sep,
        header=header,
        quoteAll=True,
        emptyValue="",
        lineSep="\n",
    )
    writer.option("extension", "tsv" if sep == TAB else "csv").csv(path)


def read_delimited_output(
    spark: SparkSession, path: str, like: DataFrame, sep: str = TAB
) -> DataFrame:
    """Read ``write_delimited`` output using the schema of ``like``. Null and empty strings are both read as empty."""
    reader = spark.read.schema(like.schema).options(
        **_QUOTE_OPTIONS, sep=sep, header=True, multiLine=True, lineSep="\n"
    )
    return reader.option("mode", "FAILFAST").csv(path).fillna("")


def show_or_write(df: DataFrame, path: str | None = None, n: int = 20) -> None:
    """Print the first ``n`` rows or, if ``path`` is given, write all rows to a new directory of TSV files."""
    if path is None:
        df.show(n, truncate=80)
        return
    nested_columns = {
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    }
    select_exprs = (
        f"to_json({sql.quote(name)})" if name in nested_columns else sql.quote(name)
        for name in df.columns
    )
    write_delimited(df.selectExpr(*select_exprs).toDF(*df.columns), path)


def require_unique_ids(df: DataFrame, id_column: str, path: str) -> None:
    """Require unique integer IDs. Concatenated exports repeat IDs, which would silently mix up different rows' scores."""
    quoted_id = sql.quote(id_column)
    id_counts = aggregate(
        df,
        [f"try_cast({quoted_id} AS BIGINT) AS number"],
        cell=f"min({quoted_id})",
        n_rows="count(*)",
    )
    if invalid := id_counts.where("n_rows > 1 OR number IS NULL").head():
        reason = (
            "is not a whole number"
            if invalid.number is None
            else f"is on {invalid.n_rows} rows"
        )
        raise InputError(
            f"{id_column} must identify the rows of {path}, but {invalid.cell or ''!r} {reason}"
        )


def _read_records(
    spark: SparkSession, path: str, sep: str, multiline: bool, output: str | None
) -> Records:
    records = Records.read(spark, path, sep, multiline)
    if records.has_rejects:
        outputs = Outputs(spark, output)
        n_rejected = outputs.write_table("rejected_lines", records.rejects()).count()
        logger.warning(
            "%d lines of %s do not fit; see %s/rejected_lines",
            n_rejected,
            path,
            outputs.root,
        )
    return records
