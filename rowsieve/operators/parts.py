"""Combine the part files of a dataset into one table, merging their schemas when the headers differ."""

from pyspark.sql import DataFrame

from rowsieve.operators.files import DelimitedFiles
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.shaping import aggregate
from rowsieve.plans.storage import materialize, materialize_with_stats


def combine_parts(files: DelimitedFiles) -> DataFrame:
    """Return each data line as ``(line_id, table_id, row_no, column_names, cells)``, aligned to its table's schema.

    Files with the same ``dataset_code`` form one table, ordered by file id, and the lowest file id is the table id.
    Columns are ordered by first appearance and matched by name. Duplicate names within a header are matched by
    occurrence index. A cell is null if its part file lacks the column.
    """
    occurrence_expr = "size(filter(slice(column_names, 1, place), earlier -> earlier = name)) AS occurrence"
    headers = files.headers.rows.where("column_names IS NOT NULL").selectExpr(
        "file_id",
        "n_lines",
        f"transform(column_names, (name, place) -> struct(name AS name, {occurrence_expr})) AS own",
    )
    dataset_headers = headers.join(
        files.catalog.select("file_id", "dataset_code"), "file_id", "left"
    )
    first_file_ids = aggregate(
        dataset_headers, ["dataset_code"], first_id="min(file_id)"
    )
    parts = join_lookup(
        dataset_headers, first_file_ids, ["dataset_code"], unique="file_id", how="left"
    )
    parts = materialize(
        parts.selectExpr("coalesce(first_id, file_id) AS table_id", *headers.columns)
    )

    part_columns = parts.selectExpr(
        "table_id", "file_id", "n_lines", "posexplode(own) AS (place, key)"
    )
    table_columns = aggregate(
        part_columns,
        ["table_id", "key"],
        origin="min(struct(file_id, place))",
        n_lines="sum(IF(place = 0, n_lines, 0))",
    )
    ordered_keys_expr = "sort_array(collect_list(struct(origin, key))).key"
    tables = materialize_with_stats(
        aggregate(
            table_columns, ["table_id"], keys=ordered_keys_expr, n_lines="sum(n_lines)"
        ),
        most="max(n_lines)",
    )
    column_mappings = join_lookup(
        parts, tables.drop("n_lines"), ["table_id"], unique="file_id"
    ).selectExpr(
        "file_id",
        "table_id",
        "keys.name AS column_names",
        "transform(keys, key -> array_position(own, key)) AS places",
    )
    lines = join_lookup(
        files.data_lines, column_mappings, ["file_id"], unique="line_id"
    )
    lines = number_rows(
        lines,
        ["file_id", "line_id"],
        "row_no",
        per=["table_id"],
        largest_group=tables.metrics["most"],
    )
    aligned_cells_expr = (
        "transform(places, place -> get(cells, int(place) - 1)) AS cells"
    )
    return lines.selectExpr(
        "line_id", "table_id", "row_no", "column_names", aligned_cells_expr
    )
