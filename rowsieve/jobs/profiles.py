"""Jobs that profile the columns of a single table, or of all portal files in one run."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells, sql
from rowsieve.functions.sampling import is_sampled
from rowsieve.operators import profile, rows
from rowsieve.operators.profile import Cells
from rowsieve.plans.ordering import number_rows
from rowsieve.plans.shaping import aggregate, create_small_df
from rowsieve.plans.storage import materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.datasets import ROW_ID


def column_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the blank, missing and NA values in every column of every file."""
    files = datasets.export_files(spark, source)
    return files.for_every_column(profile.profile_nulls(files.cells))


def infer_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file column's type (long, double or string) from all its cells, treating NA tokens as missing."""
    files = datasets.export_files(spark, source)
    return files.for_every_column(
        profile.infer_types(files.cells), inferred_type="double"
    )


def classify_columns(spark: SparkSession, source: str) -> DataFrame:
    """Classify every column of every file as sparse, numeric, categorical or free text."""
    files = datasets.export_files(spark, source)
    return files.for_every_column(profile.classify(files.cells), column_class="numeric")


def column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct values of every file column, and flag constant and binary columns."""
    files = datasets.export_files(spark, source)
    return files.for_every_column(profile.cardinality(files.cells), kind="no_rows")


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Approximate the distinct count of every file column, as a cheap estimate of its encoded width."""
    files = datasets.export_files(spark, source)
    return files.for_every_column(profile.approx_cardinality(files.cells)).drop(
        "column_name"
    )


def stray_text_cells(spark: SparkSession, source: str) -> DataFrame:
    """Find the few non-numeric values that prevent an otherwise numeric file column from parsing as numbers."""
    non_numeric_values = profile.find_non_numeric_values(
        datasets.export_files(spark, source).cells, "line_id"
    )
    return non_numeric_values.withColumnRenamed("first_id", "first_line_id")


def placeholder_values(spark: SparkSession, source: str) -> DataFrame:
    """Detect placeholders for missing values, such as UNKNOWN, a dash, 0 or -999, in every column of every file."""
    return profile.find_placeholders(datasets.export_files(spark, source).cells)


def export_profile_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect schema drift: columns added, removed or reclassified between consecutive exports of a dataset.

    Columns are matched by name, using the first occurrence of a duplicate name. Files without data are skipped.
    """
    files = datasets.export_files(spark, source)
    classes = aggregate(
        profile.classify(files.cells),
        ["file_id"],
        classes="sort_array(collect_list(struct(col_no, column_class)))",
    )
    dated_files = files.catalog.where(
        "dataset_code IS NOT NULL AND exported_at IS NOT NULL"
    )
    is_first_occurrence = (
        "array_position(column_names, column_names[it.col_no - 1]) = it.col_no"
    )
    entries_expr = f"transform(filter(classes, it -> {is_first_occurrence}), it -> (column_names[it.col_no - 1], it.column_class))"
    exports = materialize_with_stats(
        classes.join(files.headers.rows, "file_id")
        .join(dated_files, "file_id")
        .selectExpr(
            "dataset_code",
            "exported_at",
            "file_id",
            f"map_from_entries({entries_expr}) AS classes",
        )
    )
    numbered_exports = number_rows(
        exports.rows,
        ["exported_at", "file_id"],
        "place",
        per=["dataset_code"],
        largest_group=exports.n_rows,
    )
    previous_exports = numbered_exports.selectExpr(
        "dataset_code",
        "place + 1 AS place",
        "file_id AS previous_file_id",
        "classes AS before",
    )
    comparison_expr = "map_zip_with(before, classes, (name, old, new) -> struct(old AS old_class, new AS new_class))"
    comparisons = numbered_exports.join(
        previous_exports, ["dataset_code", "place"]
    ).selectExpr(
        "file_id",
        "previous_file_id",
        f"explode({comparison_expr}) AS (column_name, change)",
    )
    changed_columns = comparisons.where("NOT change.old_class <=> change.new_class")
    return changed_columns.select(
        "file_id", "column_name", "previous_file_id", "change.*"
    )


def publisher_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate counts of incomplete rows, invalid lines and sparse columns across each publisher's files."""
    files = datasets.export_files(spark, source)
    flagged_lines = files.data_lines.selectExpr(
        "file_id",
        "cells",
        f"exists(cells, cell -> {cells.is_blank('cell')}) AS has_blank",
    )
    column_stats = aggregate(
        flagged_lines.selectExpr(
            "file_id", "has_blank", "posexplode(cells) AS (place, cell)"
        ),
        ["file_id", "place"],
        n_rows="count(*)",
        n_null_rows="count_if(has_blank)",
        n_missing=f"count_if({cells.is_missing('cell')})",
    )
    data_stats = aggregate(
        column_stats,
        ["file_id"],
        n_data="max(n_rows)",
        n_null_rows="max(n_null_rows)",
        n_sparse=f"count_if({profile.is_sparse_expr()})",
    )
    file_dimensions = files.headers.rows.selectExpr(
        "file_id", "n_lines", "array_size(column_names) AS n_columns"
    )
    file_stats = (
        file_dimensions.join(data_stats, "file_id", "left")
        .join(files.catalog, "file_id", "full")
        .fillna(0)
    )
    return aggregate(
        file_stats,
        [f"{cells.null_to_empty('publisher')} AS publisher"],
        n_files="count(*)",
        n_data_lines="sum(n_data)",
        n_other_lines="sum(n_lines - n_data - int(n_columns > 0))",
        n_null_rows="sum(n_null_rows)",
        n_columns="sum(n_columns)",
        n_sparse_columns="sum(n_sparse)",
        null_row_share="coalesce(try_divide(sum(n_null_rows), sum(n_data)), 0D)",
    )


def column_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct values of every column of the donations with their frequencies."""
    donations = datasets.read_repartitioned_rows(spark, source, "donations")
    columns = rows.get_string_columns(donations)
    counts = profile.value_counts(Cells.of_table(donations, columns))
    column_name_expr = f"{sql.string_array(columns)}[col_no - 1] AS column_name"
    return counts.selectExpr(column_name_expr, "cell_text", "n_rows", "is_number")


def sample_rows(
    spark: SparkSession, source: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of the crash reports, without replacement, for profiling."""
    return rows.sample_rows(
        datasets.read_data_rows(spark, source, "crashes"), ROW_ID, fraction, seed
    )


def classify_columns_from_sample(
    spark: SparkSession, source: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Classify the crash columns cheaply, counting missing values on all rows but non-numeric values on a sample."""
    crashes = datasets.read_repartitioned_rows(spark, source, "crashes")
    columns = rows.get_string_columns(crashes)
    flagged_cells = Cells.of_table(
        crashes, columns, f"{is_sampled([ROW_ID], fraction, seed)} AS sampled"
    )
    classified = profile.classify_from_sample(flagged_cells).drop("n_rows")
    stats_by_column = {col_no: stats for col_no, *stats in classified.collect()}
    return create_small_df(
        spark,
        [
            (name, *stats_by_column.get(col_no, (0, 0, 0, "numeric")))
            for col_no, name in enumerate(columns, start=1)
        ],
        "column_name string, n_missing bigint, n_sampled bigint, sampled_non_numbers bigint, column_class string",
    )
