"""Jobs that validate and ingest raw delimited files."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells, sql
from rowsieve.functions.lines import split_ignoring_quotes
from rowsieve.operators.column_types import apply_declared_types
from rowsieve.operators.files import with_cells
from rowsieve.operators.parts import combine_parts
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.shaping import aggregate, top_n_per_group, repartition_if_small
from rowsieve.plans.storage import materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import require_columns


def ingest_delimited_files(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load delimited files into a single table of parsed, numbered data lines.

    Writes ``rows``, each file's ``columns``, and a ``quarantine`` of short, long and malformed lines with the reason.
    Each table is published only once complete, so rerunning an interrupted job neither loses nor duplicates rows.
    """
    files = datasets.export_files(spark, source)
    outputs = Outputs(spark, output)
    headers = files.headers.rows.where("column_names IS NOT NULL").select(
        "file_id", "column_names"
    )
    outputs.write_table("columns", headers.join(files.catalog, "file_id", "left"))
    outputs.write_table("quarantine", files.rejects)
    return outputs.write_table(
        "rows",
        files.numbered(files.data_lines).select(
            "line_id", "file_id", "row_no", "cells"
        ),
    )


def combine_part_files(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Merge each dataset's part files into one table of numbered rows, using the union of their columns.

    Writes the combined ``rows`` and a ``quarantine`` of short, long and malformed lines. A directory of text files is
    treated as one dataset and is also written as a ``table`` with named columns that other jobs can read.
    """
    files = datasets.export_files(spark, source, dataset_code=source)
    outputs = Outputs(spark, output)
    outputs.write_table("quarantine", files.rejects)
    combined_df = outputs.write_table("rows", combine_parts(files))
    if not datasets.is_portal(spark, source) and (first_row := combined_df.head()):
        column_names = sql.make_unique_names(
            first_row.column_names, taken=[datasets.ROW_ID, ""]
        )
        wide_df = combined_df.selectExpr(
            "row_no", *(f"cells[{index}]" for index in range(len(column_names)))
        )
        outputs.write_table("table", wide_df.toDF(datasets.ROW_ID, *column_names))
    return combined_df


def file_line_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each file's data lines, repeated headers, and short, long, malformed and empty lines."""
    files = datasets.export_files(spark, source)
    status_by_column = {
        "n_data": "data",
        "n_header_repeats": "header_repeat",
        "n_short": "short",
        "n_long": "long",
        "n_broken": "broken",
        "n_empty": "empty",
    }
    counts = aggregate(
        files.parsed,
        ["file_id"],
        n_lines="count(*)",
        n_columns="max(IF(status = 'header', size(cells), NULL))",
        **{
            name: f"count_if(status = '{status}')"
            for name, status in status_by_column.items()
        },
    )
    return counts.join(files.catalog.select("file_id"), "file_id", "full").fillna(
        0, ["n_lines", *status_by_column]
    )


def plain_split_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return the lines that a parser without quote handling would split incorrectly, with the resulting fields."""
    files = datasets.export_files(spark, source)
    quoted_lines = with_cells(files.lines.where("contains(line, '\"')"), files.catalog)
    comparison_df = quoted_lines.selectExpr(
        "line_id",
        "file_id",
        f"{split_ignoring_quotes('line', 'separator')} AS pieces",
        "array_size(cells) AS n_cells",
    )
    return comparison_df.where("NOT n_cells <=> size(pieces)")


def preview_files(spark: SparkSession, source: str, *, n: int = 5) -> DataFrame:
    """Return the first ``n`` data lines of each file along with its column names."""
    files = datasets.export_files(spark, source)
    first_lines = top_n_per_group(files.data_lines, ["file_id"], "line_id", n, "place")
    return first_lines.join(files.headers.rows, "file_id").selectExpr(
        "file_id", "place - 1 AS row_no", "column_names", "cells"
    )


def find_null_rows(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Return the positions of the lines in delimited files that contain a blank cell, without assuming a header.

    ``row_no`` is the 0-based index over all lines of a file. Lines with unbalanced quotes go to ``broken_lines``.
    """
    files = datasets.export_files(spark, source)
    line_stats = materialize_with_stats(
        with_cells(
            repartition_if_small(files.lines, "line_id"), files.catalog
        ).selectExpr(
            "file_id",
            "line_id",
            "array_size(cells) AS n_cells",
            f"array_size(filter(cells, cell -> NOT {cells.is_blank('cell')})) AS n_present",
            "IF(cells IS NULL AND line != '', line, NULL) AS broken_line",
        )
    )
    malformed_df = line_stats.rows.where("broken_line IS NOT NULL").selectExpr(
        "file_id", "line_id", "broken_line AS line"
    )
    Outputs(spark, output).write_table("broken_lines", malformed_df)
    numbered_df = number_rows(
        line_stats.rows.drop("broken_line"),
        ["line_id"],
        "row_no",
        per=["file_id"],
        largest_group=line_stats.n_rows,
    )
    return numbered_df.where("n_present < n_cells").select(
        "file_id", "row_no", "n_cells", "n_present"
    )


def load_typed_valuations(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load the valuation export and cast its columns to their declared types.

    Writes the ``valuations`` table and a ``quarantine`` of rows that fail type validation, with the failing columns.
    """
    raw_df = datasets.read_repartitioned_rows(spark, source, "valuations", output)
    outputs = Outputs(spark, output)
    require_columns(raw_df, list(datasets.VALUATION_TYPES), source)
    typed_df, rejected_df = apply_declared_types(raw_df, datasets.VALUATION_TYPES)
    outputs.write_table("quarantine", rejected_df)
    return outputs.write_table("valuations", typed_df)
