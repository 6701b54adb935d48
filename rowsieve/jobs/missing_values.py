"""Jobs that detect, count, export and impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import cells, sql
from rowsieve.operators import diagnosis, gaps
from rowsieve.operators.cleaning import Cleaning
from rowsieve.operators.points import IS_ZERO_VECTOR, to_points
from rowsieve.operators.rows import get_string_columns
from rowsieve.plans.shaping import evaluate_once
from rowsieve.plans.storage import materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.datasets import MEASURE_COLUMNS, ROW_ID
from rowsieve.sources.delimited import read_delimited_output, write_delimited
from rowsieve.sources.outputs import Outputs


def row_completeness(spark: SparkSession, source: str) -> DataFrame:
    """List the blank, missing and NA columns of each crash report, and count its non-blank cells."""
    crashes = datasets.read_repartitioned_rows(spark, source, "crashes")
    columns = get_string_columns(crashes)
    annotated = gaps.with_missing_column_names(
        crashes, columns, ["blank", "missing", "na"]
    )
    n_present_expr = f"{len(columns)} - size(blank_columns) AS n_present"
    return annotated.selectExpr(
        ROW_ID, n_present_expr, "blank_columns", "missing_columns", "na_columns"
    )


def missing_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Report which sets of valuation columns are blank together, and how often."""
    patterns = gaps.summarize_missing_patterns(
        datasets.read_data_rows(spark, source, "valuations"), ROW_ID
    )
    pattern_exprs = (
        "array_join(columns, ',') AS pattern",
        "size(columns) AS n_columns",
    )
    return patterns.selectExpr(
        *pattern_exprs, "n_rows", "share", "first_id AS first_row_id"
    )


def missing_rate_by_district_month(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values in each crash column by district and month, and flag the groups that are too sparse."""
    crashes = datasets.read_repartitioned_rows(spark, source, "crashes")
    is_date = r"crash_date RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d\z' AND try_cast(crash_date AS DATE) IS NOT NULL"
    group_exprs = {
        "district": cells.null_to_empty("district"),
        "crash_month": f"IF({is_date}, left(crash_date, 7), 'unknown')",
    }
    return gaps.compute_missing_rates(crashes, get_string_columns(crashes), group_exprs)


def export_null_rows(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the crash reports that have blank cells to ``null_rows`` as tab-separated files, and read them back."""
    crashes = datasets.read_data_rows(spark, source, "crashes", output)
    columns = get_string_columns(crashes)
    with_counts = gaps.with_blank_count(gaps.filter_rows_with_missing(crashes), columns)
    incomplete_rows = with_counts.select(ROW_ID, "n_blank", *map(sql.quote, columns))
    with Outputs(spark, output).folder("null_rows").publish() as path:
        write_delimited(incomplete_rows, path)
    return read_delimited_output(spark, path, like=incomplete_rows)


def drop_and_fill_columns(
    spark: SparkSession, source: str, *, filler: str = "0"
) -> DataFrame:
    """Drop sparse and free-text columns from the donations and fill missing numeric values, without encoding."""
    donations = datasets.read_repartitioned_rows(spark, source, "donations")
    cleaning = Cleaning.fit(donations)
    pruned_df = donations.drop(*cleaning.columns("sparse"), *cleaning.columns("text"))
    return gaps.fill_missing(pruned_df, filler, columns=cleaning.columns("numeric"))


def drop_blank_and_zero_rows(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Convert a numeric export to feature vectors, dropping rows that have a blank first cell or are all zeros.

    Rows with non-numeric or non-finite values are written to ``set_aside``. The ``report`` records how many rows each
    rule removed.
    """
    reads = datasets.meter_reads(spark, source, output)
    outputs = Outputs(spark, output)
    columns = get_string_columns(reads)
    outcome_expr = f"""CASE WHEN {cells.null_to_empty(sql.quote(columns[0]))} = '' THEN 'blank_first_cell'
                       WHEN NOT {cells.all_finite("features")} THEN 'not_numeric'
                       WHEN {IS_ZERO_VECTOR} THEN 'all_zero'
                       ELSE 'kept' END"""
    classified = materialize_with_stats(
        evaluate_once(reads, "features", cells.numbers(columns)).selectExpr(
            "*", f"{outcome_expr} AS outcome"
        ),
        **{
            rule: f"count_if(outcome = '{rule}')"
            for rule in ("blank_first_cell", "not_numeric", "all_zero", "kept")
        },
    )
    outputs.write_table(
        "set_aside",
        classified.rows.where("outcome = 'not_numeric'").drop("features", "outcome"),
    )
    outputs.report(**classified.metrics)
    return classified.rows.where("outcome = 'kept'").select(ROW_ID, "features")


def fill_from_neighbors(
    spark: SparkSession, source: str, *, measure: str = "flow_gpm", k: int = 5
) -> DataFrame:
    """Impute a well's missing ``measure`` as the mean over the ``k`` complete wells nearest in the other measures."""
    wells = datasets.read_wells(spark, source)
    feature_columns = [name for name in MEASURE_COLUMNS if name != measure]
    recipients = to_points(
        wells.where(f"{measure} IS NULL OR isnan({measure})"),
        "well_id",
        feature_columns,
    )
    donors = to_points(
        wells.where(cells.is_finite(measure)), "well_id", feature_columns, measure
    )
    imputed = diagnosis.compute_neighbor_mean(recipients, donors, measure, k)
    return imputed.selectExpr(
        "id AS well_id", "neighbor_ids AS donor_ids", f"mean AS filled_{measure}"
    )


def zero_fill_effect(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Distinguish true outliers among the incomplete valuations from artifacts of filling missing values with zero."""
    points = datasets.valuations_to_points(
        datasets.read_repartitioned_rows(spark, source, "valuations"), gap=float("nan")
    )
    return diagnosis.measure_zero_fill_effect(points, k).withColumnRenamed("id", ROW_ID)
